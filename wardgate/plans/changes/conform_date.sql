SELECT change_id, cell_position, table_name, column_name, raw, date_value, failed
FROM converted_cells WHERE kind = 'date'
