SELECT change_id, cell_position, table_name, column_name, raw, integer_value, flag_value, amount_value, date_value,
    time_micros, failed
FROM converted_cells
