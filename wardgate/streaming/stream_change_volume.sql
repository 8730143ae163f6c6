SELECT date_trunc('hour', changed_at) AS hour_start, table_name, op, count(*) AS requests,
    count(*) - count(row_key) AS null_keys, coalesce(sum(len(cells)), 0)::BIGINT AS cells_sent
FROM (SELECT DISTINCT * FROM change_requests)
GROUP BY ALL
