SELECT appointment_id, time_micros AS appointment_time, appointment_date, patient_id, doctor_id, confirmed, completed,
    canceled, list_intersect(violations, ['type_appointment_time']) AS problems
FROM audited_appointments
