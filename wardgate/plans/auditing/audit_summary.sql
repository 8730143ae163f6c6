SELECT table_name, rule, count(row_id) AS rows_checked,
    count(*) FILTER (list_contains(violations, rule)) AS rows_violating
FROM declared_rules LEFT JOIN audited_rows USING (table_name)
GROUP BY ALL
