WITH history(place, kind, event_id, patient_id, event_date) AS (
    SELECT 1, 'appointment', appointment_id, patient_id, appointment_date FROM keyed_appointments
    UNION ALL SELECT 2, 'visit', medical_record_id, patient_id, visit_date FROM keyed_visits
    UNION ALL SELECT 3, 'prescription', prescription_id, patient_id, date_prescribed FROM keyed_prescriptions
    UNION ALL SELECT 4, 'payment', payment_id, patient_id, transaction_date
    FROM keyed_payments NATURAL JOIN keyed_payers
    UNION ALL SELECT 5, 'review', review_id, patient_id, date_submitted FROM keyed_reviews
)
SELECT kind, event_id, patient_id, event_date, row_number() OVER w AS event_number,
    (event_date - lag(event_date) OVER w)::INT AS days_since_previous
FROM history WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, place, event_id)
