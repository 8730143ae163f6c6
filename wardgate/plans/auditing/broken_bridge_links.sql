SELECT table_name, left_id, right_id,
    CASE WHEN has_left THEN 'right' WHEN has_right THEN 'left' ELSE 'both' END AS missing_end, count(*) AS row_count
FROM (
    SELECT *, EXISTS (FROM parent_rows WHERE parent_table = left_table AND id = left_id) AS has_left,
        EXISTS (FROM parent_rows WHERE parent_table = right_table AND id = right_id) AS has_right
    FROM bridge_rows
)
WHERE NOT (has_left AND has_right)
GROUP BY ALL
