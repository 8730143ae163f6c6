SELECT diagnosis, coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS gender, count(*) AS visits,
    count(DISTINCT patient_id) AS patients
FROM (
    SELECT folded_diagnosis AS diagnosis, patient_id,
        (strftime(visit_date, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) // 10000 AS age,
        CASE WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS band,
        CASE lower(rtrim(gender, ' ')) WHEN 'male' THEN 'male' WHEN 'female' THEN 'female' ELSE 'other' END AS sex
    FROM keyed_visits JOIN keyed_patients USING (patient_id)
    WHERE folded_diagnosis IS NOT NULL AND visit_date >= dob
)
GROUP BY diagnosis, CUBE (band, sex)
