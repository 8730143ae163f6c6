SELECT change_id, r.table_name, r.row_key,
    CASE WHEN own.row_id IS NULL THEN 'not_found' WHEN count(c.row_id) > 0 THEN 'blocked' ELSE 'allowed' END AS verdict,
    count(c.row_id) AS referencing_rows, list_sort(list_distinct(list(c.table_name))) AS blocking_tables
FROM feed_requests r
LEFT JOIN loaded_rows own ON own.table_name = r.table_name AND own.id = r.row_key::VARCHAR
LEFT JOIN loaded_references c ON c.parent_table = r.table_name AND c.value = r.row_key::VARCHAR
WHERE op = 'delete'
GROUP BY change_id, r.table_name, r.row_key, own.row_id
