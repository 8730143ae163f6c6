SELECT payment_id, count(*) AS deliveries,
    count(DISTINCT (credit_card, transaction_date, amount, pending, failed, completed, cash, insurance)) AS versions,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM payment_methods WHERE payment_id IS NOT NULL
GROUP BY ALL HAVING deliveries > 1
