WITH families AS (
    SELECT c.table_name, c.column_name, id, count(row_id) AS children
    FROM declared_columns c
    JOIN (SELECT DISTINCT parent_table, id FROM parent_rows WHERE id IS NOT NULL) p USING (parent_table)
    LEFT JOIN column_values v ON v.table_name = c.table_name AND v.column_name = c.column_name AND v.value = id::VARCHAR
    GROUP BY ALL
)
SELECT table_name, column_name, parent_table, count(id) AS parents, count(*) FILTER (children = 0) AS childless_parents,
    coalesce(sum(children), 0)::BIGINT AS child_rows,
    list(children ORDER BY children)[(count(*) + 1) // 2] AS median_children,
    max(children) AS max_children, first(id ORDER BY children DESC, id) AS hottest_key
FROM declared_columns LEFT JOIN families USING (table_name, column_name)
WHERE parent_table IS NOT NULL
GROUP BY ALL
