SELECT table_name, column_name, c.column_position, if(c.kind = 'time', 'bigint', c.kind) AS data_type, c.is_required,
    c.column_position <= c.key_size AS in_primary_key, c.load_level, count(row_id) AS table_rows,
    if(c.kind = 'time', (SELECT count(time_micros) FROM timed_appointments), count(value)) AS filled_rows
FROM declared_columns c LEFT JOIN column_values USING (table_name, column_name)
GROUP BY table_name, column_name, c.column_position, c.kind, c.is_required, c.key_size, c.load_level
