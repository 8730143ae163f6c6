WITH RECURSIVE sampled AS (
    SELECT row_id, table_name, id FROM loaded_rows WHERE table_name = 'patients' AND id::BIGINT % 20 = 0
    UNION
    SELECT r.row_id, r.table_name, r.id
    FROM sampled s JOIN loaded_references r ON r.parent_table = s.table_name AND r.value = s.id
), kept AS (
    SELECT row_id FROM sampled
    UNION
    SELECT p.row_id
    FROM kept JOIN loaded_references r USING (row_id) JOIN loaded_rows p ON p.table_name = r.parent_table
        AND p.id = r.value
)
SELECT table_name, count(row_id) AS rows_loaded,
    count(*) FILTER (row_id IN (SELECT row_id FROM sampled)) AS rows_sampled,
    count(*) FILTER (row_id IN (FROM kept EXCEPT SELECT row_id FROM sampled)) AS rows_added
FROM declared_tables LEFT JOIN loaded_rows USING (table_name)
GROUP BY ALL
