WITH courses AS (FROM keyed_prescriptions WHERE expiry_date > date_prescribed)
SELECT a.medication AS medication_a, b.medication AS medication_b, count(DISTINCT patient_id) AS patients,
    min(greatest(a.date_prescribed, b.date_prescribed)) AS first_overlap
FROM courses a JOIN courses b USING (patient_id)
WHERE a.medication < b.medication AND a.date_prescribed < b.expiry_date AND b.date_prescribed < a.expiry_date
GROUP BY ALL
