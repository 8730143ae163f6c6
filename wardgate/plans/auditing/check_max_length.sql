SELECT table_name, column_name, width AS declared_width, count(n) AS values_checked,
    count(*) FILTER (n = width) AS values_at_width, count(*) FILTER (n > width) AS values_too_long,
    max(n)::INT AS longest, coalesce(sum(n - width) FILTER (n > width), 0)::BIGINT AS excess_characters
FROM declared_columns
LEFT JOIN (SELECT table_name, column_name, length(rtrim(value, ' ')) AS n FROM column_values)
    USING (table_name, column_name)
WHERE width IS NOT NULL
GROUP BY ALL
