WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM numbered_rows n
            WHERE n.table_name = r.table_name AND n.row_key[1] = r.row_key::VARCHAR) AS own,
        coalesce((
            SELECT list(v.table_name) FROM column_values v
            WHERE v.parent_table = r.table_name AND v.value = r.row_key::VARCHAR
        ), []) AS referring
    FROM (SELECT DISTINCT table_name, row_key FROM feed_requests WHERE op = 'delete' AND row_key IS NOT NULL) r
)
SELECT table_name, row_key,
    CASE WHEN own = 0 THEN 'not_found' WHEN len(referring) > 0 THEN 'blocked' ELSE 'allowed' END AS verdict,
    len(referring) AS referencing_rows, list_sort(list_distinct(referring)) AS blocking_tables,
    if(verdict = 'allowed', own, 0) AS rows_deleted
FROM counted
