SELECT change_id, cell_position, table_name, column_name, raw, amount_value, failed
FROM converted_cells WHERE kind = 'decimal(10,2)'
