WITH roles AS (
    SELECT r.change_id, row_key, role, cell_position IS NULL AS omitted, if(omitted, false, flag_value) AS flag
    FROM (
        SELECT *, unnest(['accountant', 'admin', 'receptionist']) AS role
        FROM feed_requests WHERE table_name = 'staff' AND op = 'insert'
    ) r
    LEFT JOIN request_cells c ON c.change_id = r.change_id AND column_name = role
    QUALIFY row_number() OVER (PARTITION BY r.change_id, role ORDER BY cell_position) = 1
)
SELECT change_id, row_key AS staff_id, max(flag) FILTER (role = 'accountant') AS accountant,
    max(flag) FILTER (role = 'admin') AS admin, max(flag) FILTER (role = 'receptionist') AS receptionist,
    coalesce(list(role ORDER BY role) FILTER (omitted), []) AS defaulted,
    count(flag) < 3 OR count(*) FILTER (flag) = 1 AS passes_role_check
FROM roles GROUP BY ALL
