SELECT patient_id, medication, prescription_id, doctor_id, expiry_date,
    (
        SELECT min(appointment_date) FROM keyed_appointments a
        WHERE a.patient_id = p.patient_id AND appointment_date >= DATE '2025-01-01' AND canceled IS NOT TRUE
    ) AS next_appointment,
    (
        SELECT min(phone_number) FROM patient_phone n
        WHERE n.patient_id = p.patient_id AND rtrim(phone_number, ' ') <> ''
    ) AS phone_number
FROM (
    FROM keyed_prescriptions WHERE patient_id IS NOT NULL AND medication IS NOT NULL AND expiry_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, medication ORDER BY expiry_date DESC, prescription_id DESC) = 1
) p
WHERE expiry_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-30'
