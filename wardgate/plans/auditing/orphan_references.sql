SELECT table_name, column_name, value::BIGINT AS missing_key, parent_table, is_required, count(*) AS row_count
FROM unmatched_references
WHERE relationship = 'one to many' AND (value IS NOT NULL OR is_required)
GROUP BY ALL
