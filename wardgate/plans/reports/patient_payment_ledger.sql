SELECT payment_id, patient_id, row_number() OVER w AS entry_number, transaction_date, amount, status,
    (sum(if(status = 'completed', amount, 0)) OVER w)::DECIMAL(20, 2) AS paid_to_date,
    (sum(if(status = 'pending', amount, 0)) OVER w)::DECIMAL(20, 2) AS pending_to_date
FROM keyed_payments JOIN keyed_payers USING (payment_id)
WHERE amount > 0 AND transaction_date IS NOT NULL AND patient_id IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY transaction_date, payment_id)
