SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS table_rows,
    coalesce(sum(n) FILTER (folded IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (folded = ''), 0)::BIGINT AS empty_rows,
    count(folded) AS distinct_values, coalesce(max(n) FILTER (folded IS NOT NULL), 0) AS commonest_rows
FROM declared_columns
LEFT JOIN (SELECT table_name, column_name, folded, count(*) AS n FROM column_values GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY ALL
