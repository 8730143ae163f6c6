SELECT change_id, cell_position, table_name, column_name, raw, flag_value, failed
FROM converted_cells WHERE kind = 'boolean'
