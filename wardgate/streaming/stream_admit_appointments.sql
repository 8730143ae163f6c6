SELECT booked_at::DATE AS booked_date,
    count(*) FILTER (list_has_all(['pk'], violations)) AS rows_accepted,
    count(*) FILTER (NOT list_has_all(['pk'], violations)) AS rows_quarantined,
    count(*) FILTER ('nn_appointment_id' IN violations) AS null_id,
    count(*) FILTER ('type_appointment_time' IN violations) AS bad_time,
    count(*) FILTER ('chk_status' IN violations) AS bad_status,
    count(*) FILTER ('fk_patient_id' IN violations) AS unknown_patient,
    count(*) FILTER ('fk_doctor_id' IN violations) AS unknown_doctor
FROM audited_appointments GROUP BY ALL
