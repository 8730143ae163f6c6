WITH booked AS (
    SELECT patient_id, appointment_date AS care_date, count(*) AS n FROM keyed_appointments WHERE completed GROUP BY ALL
), recorded AS (
    SELECT patient_id, visit_date AS care_date, count(*) AS n FROM keyed_visits GROUP BY ALL
)
SELECT patient_id, care_date, coalesce(b.n, 0) AS completed_appointments, coalesce(r.n, 0) AS visits,
    CASE WHEN r.n IS NULL THEN 'no_record' WHEN b.n IS NULL THEN 'no_appointment' ELSE 'count_differs' END AS problem
FROM booked b FULL JOIN recorded r USING (patient_id, care_date)
WHERE patient_id IS NOT NULL AND care_date IS NOT NULL AND b.n IS DISTINCT FROM r.n
