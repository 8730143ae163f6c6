SELECT table_name, row_key, 'fk_' || column_name AS rule, value::BIGINT AS missing_key
FROM unmatched_references WHERE relationship = 'bridge'
