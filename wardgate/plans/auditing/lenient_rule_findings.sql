SELECT 'nurse' AS table_name, id_nurse AS row_key, 'email_without_at' AS finding FROM nurse
WHERE NOT contains(email, '@')
UNION ALL
SELECT 'payment_methods', payment_id, 'card_not_digits' FROM payment_methods
WHERE length(rtrim(credit_card, ' ')) = 16 AND NOT regexp_full_match(credit_card, '[0-9]{16} *')
UNION ALL
SELECT 'payment_methods', payment_id, 'several_statuses' FROM labelled_payments WHERE status = 'multiple'
UNION ALL
SELECT 'payment_methods', payment_id, 'several_methods' FROM payment_methods
WHERE cash AND insurance OR (cash OR insurance) AND credit_card IS NOT NULL
UNION ALL
SELECT 'staff', staff_id, 'clash_hidden_by_null' FROM staff
WHERE list_sort([accountant, admin, receptionist]) IS NOT DISTINCT FROM [true, true, NULL]
UNION ALL
SELECT 'appointments', appointment_id, 'clash_hidden_by_null' FROM appointments
WHERE list_sort([confirmed, completed, canceled]) IS NOT DISTINCT FROM [true, true, NULL]
UNION ALL
SELECT 'appointments', appointment_id, 'incomplete_booking' FROM appointments
WHERE appointment_time IS NULL OR appointment_date IS NULL OR patient_id IS NULL OR doctor_id IS NULL
