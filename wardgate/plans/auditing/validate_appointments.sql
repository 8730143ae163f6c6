SELECT appointment_id, time_micros, appointment_date, patient_id, doctor_id, confirmed, completed, canceled, violations
FROM audited_appointments
