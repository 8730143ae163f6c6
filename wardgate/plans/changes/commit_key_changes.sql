WITH counted AS (
    SELECT *,
        (
            SELECT count(*) FROM loaded_references WHERE parent_table = r.table_name AND value = r.row_key::VARCHAR
        ) AS referring,
        EXISTS (FROM loaded_rows l WHERE l.table_name = r.table_name AND l.id = r.row_key::VARCHAR) AS found,
        EXISTS (FROM loaded_rows l WHERE l.table_name = r.table_name AND l.id = r.new_key::VARCHAR) AS taken,
        count(*) OVER (PARTITION BY table_name, row_key) + count(*) OVER (PARTITION BY table_name, new_key) > 2 AS twice
    FROM feed_requests r WHERE op = 'rekey'
)
SELECT change_id, table_name, row_key, new_key, referring AS referencing_rows,
    CASE WHEN NOT found THEN 'not_found' WHEN referring > 0 THEN 'referenced' WHEN new_key IS NULL THEN 'null_key'
        WHEN taken THEN 'key_taken' WHEN twice THEN 'requested_twice' ELSE 'allowed' END AS verdict
FROM counted
