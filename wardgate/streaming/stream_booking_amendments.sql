SELECT DISTINCT change_id, booked_at, appointment_id, op, changed_at
FROM appointments JOIN change_requests ON row_key = appointment_id
WHERE table_name = 'appointments' AND op IN ('update', 'delete')
    AND changed_at BETWEEN booked_at AND booked_at + INTERVAL 168 HOURS
