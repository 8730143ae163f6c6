WITH RECURSIVE removed AS (
    SELECT n.row_id, r.table_name, r.row_key::VARCHAR AS id
    FROM feed_requests r LEFT JOIN numbered_rows n ON n.table_name = r.table_name AND n.row_key[1] = r.row_key::VARCHAR
    WHERE r.table_name = 'patients' AND op = 'delete'
    UNION
    SELECT v.row_id, v.table_name, v.row_key[1]
    FROM removed r JOIN column_values v ON v.parent_table = r.table_name AND v.value = r.id
)
SELECT table_name, count(row_id) AS rows_before,
    count(*) FILTER (row_id IN (SELECT row_id FROM removed)) AS rows_removed,
    count(row_id) - count(*) FILTER (row_id IN (SELECT row_id FROM removed)) AS rows_after
FROM declared_tables LEFT JOIN numbered_rows USING (table_name)
WHERE load_level >= 2
GROUP BY ALL
