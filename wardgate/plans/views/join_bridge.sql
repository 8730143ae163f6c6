WITH ends AS (FROM parent_rows QUALIFY count(id) OVER (PARTITION BY parent_table, id) = 1)
SELECT DISTINCT table_name, left_id, right_id, l.description AS left_text, r.description AS right_text
FROM bridge_rows
JOIN ends l ON l.parent_table = left_table AND l.id = left_id
JOIN ends r ON r.parent_table = right_table AND r.id = right_id
