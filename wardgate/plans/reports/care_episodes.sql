WITH spaced AS (
    SELECT *, coalesce(visit_date - lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) > 30,
        true) AS opens
    FROM keyed_visits WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
), episodes AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY visit_date))::INT AS episode_number FROM spaced
)
SELECT patient_id, episode_number, min(visit_date) AS start_date, max(visit_date) AS end_date,
    count(DISTINCT medical_record_id) AS visits, count(DISTINCT doctor_id) AS doctors,
    count(DISTINCT folded_diagnosis) AS diagnoses
FROM episodes LEFT JOIN medic_doctors ON medic_record_id = medical_record_id
GROUP BY ALL
