WITH batched AS (
    SELECT payment_id, amount, date_trunc('quarter', received_at)::DATE AS batch_start,
        payment_id IS NOT NULL AND coalesce(amount > 0, true)
            AND coalesce(length(rtrim(credit_card, ' ')), 16) = 16 AS valid
    FROM payment_methods
), accepted AS (
    -- An id is accepted in the first batch that has exactly one valid row for it.
    SELECT payment_id, min(batch_start) AS accepted_in
    FROM (SELECT payment_id, batch_start FROM batched WHERE valid GROUP BY ALL HAVING count(*) = 1)
    GROUP BY ALL
), judged AS (
    SELECT batch_start, amount, CASE WHEN NOT valid THEN 'row' WHEN accepted_in < batch_start THEN 'stored'
        WHEN accepted_in = batch_start THEN 'accepted' ELSE 'key' END AS stage
    FROM batched LEFT JOIN accepted USING (payment_id)
)
SELECT batch_start, count(*) AS rows_read, count(*) FILTER (stage = 'row') AS refused_row,
    count(*) FILTER (stage = 'stored') AS refused_stored, count(*) FILTER (stage = 'key') AS refused_key,
    count(*) FILTER (stage = 'accepted') AS rows_accepted,
    (sum(rows_accepted) OVER so_far)::BIGINT AS stored_rows,
    coalesce(sum(sum(amount) FILTER (stage = 'accepted')) OVER so_far, 0)::DECIMAL(20, 2) AS stored_amount
FROM judged GROUP BY batch_start WINDOW so_far AS (ORDER BY batch_start)
