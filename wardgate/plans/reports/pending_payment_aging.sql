SELECT patient_id, count(*) AS payments,
    sum(if(age <= 30, amount, 0))::DECIMAL(20, 2) AS up_to_30,
    sum(if(age > 30 AND age <= 60, amount, 0))::DECIMAL(20, 2) AS days_31_60,
    sum(if(age > 60 AND age <= 90, amount, 0))::DECIMAL(20, 2) AS days_61_90,
    sum(if(age > 90, amount, 0))::DECIMAL(20, 2) AS over_90,
    sum(if(age IS NULL, amount, 0))::DECIMAL(20, 2) AS undated,
    min(transaction_date) AS oldest_date
FROM (SELECT *, DATE '2025-01-01' - transaction_date AS age FROM keyed_payments) LEFT JOIN keyed_payers
    USING (payment_id)
WHERE amount > 0 AND status = 'pending'
GROUP BY ALL
