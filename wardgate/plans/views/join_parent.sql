SELECT appointment_id, appointment_date, patient_id, doctor_id, specialization, p.last_name AS patient_last_name,
    p.dob AS patient_dob, nurse_id, name_nurse, department_id, department_name
FROM appointments
LEFT JOIN keyed_doctors USING (doctor_id)
LEFT JOIN keyed_patients p USING (patient_id)
LEFT JOIN keyed_nurses ON id_nurse = nurse_id
LEFT JOIN keyed_departments ON dept_id = department_id
