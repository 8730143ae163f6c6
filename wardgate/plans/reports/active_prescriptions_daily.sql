SELECT medication, day::DATE AS active_date, count(*) AS active_prescriptions, count(DISTINCT patient_id) AS patients
FROM keyed_prescriptions
JOIN generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(day)
    ON day >= date_prescribed AND day < expiry_date
WHERE medication IS NOT NULL
GROUP BY ALL
