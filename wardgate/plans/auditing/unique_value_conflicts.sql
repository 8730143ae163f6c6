SELECT table_name, column_name, folded AS shared_value, count(*) AS row_count,
    count(DISTINCT row_key[1]) AS distinct_ids, min(row_key[1]::BIGINT) AS min_id, max(row_key[1]::BIGINT) AS max_id
FROM column_values
WHERE is_unique AND (value IS NOT NULL OR table_name = 'staff')
GROUP BY ALL HAVING row_count > 1
