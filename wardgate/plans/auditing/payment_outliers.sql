SELECT payment_id, method, amount, lower_quartile, upper_quartile
FROM keyed_payments JOIN (
    SELECT method, list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM keyed_payments WHERE amount > 0 GROUP BY ALL
) USING (method)
WHERE amount - upper_quartile > 3 * (upper_quartile - lower_quartile)
