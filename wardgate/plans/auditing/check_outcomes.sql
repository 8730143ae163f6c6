SELECT table_name, rule, count(*) FILTER (outcome) AS rows_true, count(*) FILTER (NOT outcome) AS rows_false,
    count(row_id) FILTER (outcome IS NULL) AS rows_unknown
FROM declared_checks LEFT JOIN check_results USING (table_name, rule)
GROUP BY ALL
