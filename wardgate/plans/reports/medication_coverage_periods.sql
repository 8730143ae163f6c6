WITH courses AS (
    SELECT patient_id, medication, date_prescribed, expiry_date FROM keyed_prescriptions
    WHERE patient_id IS NOT NULL AND medication IS NOT NULL AND expiry_date > date_prescribed
), run_starts AS (
    SELECT DISTINCT patient_id, medication, date_prescribed FROM courses c
    WHERE NOT EXISTS (
        FROM courses e WHERE e.patient_id = c.patient_id AND e.medication = c.medication
            AND e.date_prescribed < c.date_prescribed AND e.expiry_date >= c.date_prescribed
    )
), runs AS (
    SELECT c.patient_id, c.medication, s.date_prescribed AS start_date, max(expiry_date) AS end_date,
        count(*) AS prescriptions
    FROM courses c ASOF JOIN run_starts s USING (patient_id, medication, date_prescribed)
    GROUP BY ALL
)
SELECT *, (start_date - lag(end_date) OVER (PARTITION BY patient_id, medication ORDER BY start_date))::INT AS gap_days
FROM runs
