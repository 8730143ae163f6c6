SELECT doctor_id, appointment_date, time_micros, count(*) AS bookings, count(DISTINCT patient_id) AS patients,
    min(appointment_id) AS first_appointment_id
FROM keyed_appointments
WHERE canceled IS NOT TRUE AND doctor_id IS NOT NULL AND appointment_date IS NOT NULL AND time_micros IS NOT NULL
GROUP BY ALL HAVING bookings > 1
