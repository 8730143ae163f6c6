SELECT change_id, cell_position, table_name, column_name, raw, time_micros, failed
FROM converted_cells WHERE kind = 'time'
