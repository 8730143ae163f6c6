WITH requested AS (
    FROM feed_requests WHERE table_name = 'appointments' AND row_key IS NOT NULL
), live AS (
    FROM requested r WHERE op IN ('insert', 'update')
        AND NOT EXISTS (FROM requested d WHERE d.op = 'delete' AND d.row_key = r.row_key AND d.change_id > r.change_id)
), first_cells AS (
    FROM request_cells QUALIFY row_number() OVER (PARTITION BY change_id, column_name ORDER BY cell_position) = 1
)
SELECT row_key AS appointment_id,
    first(flag_value ORDER BY change_id DESC) FILTER (column_name = 'confirmed') AS confirmed,
    first(flag_value ORDER BY change_id DESC) FILTER (column_name = 'completed') AS completed,
    first(flag_value ORDER BY change_id DESC) FILTER (column_name = 'canceled') AS canceled,
    max(change_id) AS last_change_id
FROM live LEFT JOIN first_cells USING (change_id)
GROUP BY ALL
