WITH flagged(flag_group, row_key, flags, names) AS (
    SELECT 'staff_role', staff_id, [accountant, admin, receptionist], ['accountant', 'admin', 'receptionist'] FROM staff
    UNION ALL
    SELECT 'appointment_status', appointment_id, [confirmed, completed, canceled],
        ['confirmed', 'completed', 'canceled']
    FROM appointments
)
SELECT flag_group, row_key,
    CASE WHEN len([flag FOR flag IN flags IF flag]) > 1 THEN 'multiple' WHEN list_count(flags) < 3 THEN 'unknown'
        ELSE coalesce(names[list_position(flags, true)], 'none') END AS label
FROM flagged
UNION ALL SELECT 'payment_status', payment_id, status FROM labelled_payments
UNION ALL SELECT 'payment_method', payment_id, method FROM labelled_payments
