SELECT table_name, row_key, list(column_name ORDER BY column_name) AS null_columns
FROM column_values WHERE is_required AND value IS NULL
GROUP BY row_id, table_name, row_key
