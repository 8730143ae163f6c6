SELECT 'payment_methods' AS table_name, [payment_id::VARCHAR] AS row_key, 'chk_amount' AS rule,
    [amount::VARCHAR] AS checked_values
FROM payment_methods WHERE amount <= 0
