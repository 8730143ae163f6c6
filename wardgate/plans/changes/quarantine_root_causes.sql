WITH RECURSIVE reached AS (
    SELECT row_id, table_name, parent_table, value FROM failed_references
    UNION
    SELECT r.row_id, r.table_name, f.parent_table, f.value
    FROM reached r JOIN failed_references f ON f.table_name = r.parent_table AND f.id = r.value
)
SELECT parent_table AS root_table, value::BIGINT AS root_key, table_name,
    if(EXISTS (FROM parent_rows p WHERE p.parent_table = r.parent_table AND p.id::VARCHAR = r.value),
        'refused', 'missing') AS cause,
    count(*) AS rows_lost
FROM reached r
WHERE NOT EXISTS (FROM failed_references f WHERE f.table_name = r.parent_table AND f.id = r.value)
GROUP BY parent_table, value, table_name
