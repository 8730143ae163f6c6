SELECT transaction_date, method, count(*) AS payments, sum(amount)::DECIMAL(20, 2) AS total_amount,
    count(*) FILTER (first_received::DATE - transaction_date > 7) AS late_payments
FROM (
    SELECT payment_id, transaction_date, amount, method, min(received_at) AS first_received
    FROM labelled_payments
    WHERE payment_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND status = 'completed'
    GROUP BY ALL
)
GROUP BY ALL
