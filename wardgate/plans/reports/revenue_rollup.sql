SELECT coalesce(month, 'all') AS payment_month, coalesce(p.method, 'all') AS method,
    coalesce(p.status, 'all') AS status,
    count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM (SELECT *, coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month FROM keyed_payments
    WHERE amount > 0) p
GROUP BY ROLLUP (month, p.method, p.status)
