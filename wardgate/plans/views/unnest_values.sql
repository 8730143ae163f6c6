SELECT patient_id, phone_number, length(rtrim(phone_number, ' ')) > 20 AS too_long,
    NOT EXISTS (
        FROM patient_phone s
        WHERE s.patient_id = f.patient_id AND lower(rtrim(s.phone_number, ' ')) = lower(rtrim(f.phone_number, ' '))
    ) AS is_new
FROM (
    SELECT patient_id, min(number) AS phone_number
    FROM (SELECT patient_id, unnest(form_phones) AS number FROM patients)
    WHERE patient_id IS NOT NULL AND number IS NOT NULL
    GROUP BY patient_id, lower(rtrim(number, ' '))
) f
