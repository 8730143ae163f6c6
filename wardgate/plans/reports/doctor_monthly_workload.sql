WITH work AS (
    SELECT doctor_id, appointment_date AS day, appointment_id, completed, canceled, patient_id FROM keyed_appointments
    UNION ALL BY NAME
    SELECT doctor_id, visit_date AS day, medical_record_id
    FROM keyed_visits JOIN medic_doctors ON medic_record_id = medical_record_id
    UNION ALL BY NAME
    SELECT doctor_id, date_prescribed AS day, prescription_id FROM keyed_prescriptions
)
SELECT doctor_id, date_trunc('month', day)::DATE AS month_start, count(appointment_id) AS appointments,
    count(*) FILTER (completed) AS completed, count(*) FILTER (canceled) AS canceled,
    count(DISTINCT patient_id) AS patients, count(DISTINCT medical_record_id) AS visits,
    count(prescription_id) AS prescriptions,
    count(*) FILTER (canceled) / nullif(count(appointment_id), 0) AS cancellation_rate
FROM work SEMI JOIN keyed_doctors USING (doctor_id)
WHERE day IS NOT NULL
GROUP BY ALL
