SELECT *, EXISTS (FROM payment_methods m WHERE m.payment_id = p.payment_id) AS payment_exists
FROM (
    SELECT payment_id, count(*) AS payer_rows, count(DISTINCT patient_id) AS distinct_payers
    FROM patient_payment GROUP BY ALL
) p
WHERE payer_rows > 1 OR NOT EXISTS (FROM payment_methods m WHERE m.payment_id = p.payment_id)
