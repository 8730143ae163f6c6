SELECT payment_id, transaction_date, amount,
    (SELECT count(*) FROM patient_payment p WHERE p.payment_id = m.payment_id) AS payer_rows,
    patient_id, first_name, last_name
FROM payment_methods m LEFT JOIN keyed_payers USING (payment_id) LEFT JOIN keyed_patients USING (patient_id)
