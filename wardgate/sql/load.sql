-- A load, one level of tables after the other. Each step carries all rows accepted so far.
load_steps(load_level, row_id, table_name, id) AS (
    SELECT -1, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR
    UNION ALL (
        WITH standing AS (
            SELECT row_id, table_name, row_key[1] AS id, load_level
            FROM numbered_rows JOIN declared_tables USING (table_name)
            WHERE load_level IN (SELECT load_level + 1 FROM load_steps)
                AND row_id NOT IN (SELECT row_id FROM own_violations)
                AND row_id NOT IN (
                    SELECT v.row_id
                    FROM column_values v ANTI JOIN load_steps s ON s.table_name = v.parent_table AND s.id = v.value
                    WHERE v.parent_table IS NOT NULL AND v.value IS NOT NULL
                )
        ), colliding AS (
            SELECT row_id FROM key_claims SEMI JOIN standing USING (row_id)
            QUALIFY count(*) OVER (PARTITION BY table_name, rule, key_values) > 1
        )
        SELECT load_level, row_id, table_name, id FROM standing ANTI JOIN colliding USING (row_id)
        UNION ALL SELECT load_level + 1, row_id, table_name, id FROM load_steps WHERE load_level < 4
    )
);
loaded_rows AS (
    SELECT *, row_key[1] AS id FROM numbered_rows WHERE row_id IN (SELECT row_id FROM load_steps WHERE load_level = 4)
);
loaded_references AS (
    SELECT row_id, table_name, row_key[1] AS id, parent_table, value
    FROM column_values SEMI JOIN loaded_rows USING (row_id) WHERE parent_table IS NOT NULL
);

-- The references for which otherwise valid rows were refused, and the stage at which each row ended.
failed_references AS (
    SELECT v.row_id, v.table_name, v.row_key[1] AS id, v.parent_table, v.value
    FROM column_values v ANTI JOIN loaded_rows p ON p.table_name = v.parent_table AND p.id = v.value
    WHERE v.parent_table IS NOT NULL AND v.value IS NOT NULL AND v.row_id NOT IN (SELECT row_id FROM own_violations)
);
load_stages AS (
    SELECT table_name, CASE
        WHEN row_id IN (SELECT row_id FROM loaded_rows) THEN 'accepted'
        WHEN row_id IN (SELECT row_id FROM own_violations WHERE rule LIKE 'type%') THEN 'type'
        WHEN row_id IN (SELECT row_id FROM own_violations) THEN 'row'
        WHEN row_id IN (SELECT row_id FROM failed_references) THEN 'parent'
        ELSE 'key' END AS stage
    FROM numbered_rows
);
