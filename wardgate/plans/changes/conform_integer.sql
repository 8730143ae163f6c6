SELECT change_id, cell_position, table_name, column_name, raw, integer_value, failed
FROM converted_cells WHERE kind IN ('bigint', 'int')
