SELECT table_name, count(stage) AS rows_read, count(*) FILTER (stage = 'accepted') AS rows_accepted,
    count(*) FILTER (stage = 'type') AS refused_type, count(*) FILTER (stage = 'row') AS refused_row,
    count(*) FILTER (stage = 'parent') AS refused_parent, count(*) FILTER (stage = 'key') AS refused_key
FROM declared_tables LEFT JOIN load_stages USING (table_name)
GROUP BY ALL
