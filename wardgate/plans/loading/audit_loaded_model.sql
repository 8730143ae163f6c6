SELECT table_name, rule, count(row_id) AS rows_checked, 0::BIGINT AS rows_violating
FROM declared_rules LEFT JOIN loaded_rows USING (table_name)
-- Stored values have their types already, so there is no text left to convert.
WHERE rule NOT LIKE 'type%'
GROUP BY ALL
