WITH cohorts AS (
    SELECT patient_id, visit_date,
        date_trunc('month', min(visit_date) OVER (PARTITION BY patient_id))::DATE AS cohort_month
    FROM keyed_visits WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT patient_id) AS cohort_patients FROM cohorts GROUP BY ALL
)
SELECT cohort_month, datediff('month', cohort_month, visit_date)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_patients, active_patients / cohort_patients AS retention
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_patients
