SELECT k.table_name, key_values[1]::BIGINT AS key_1, key_values[2] AS key_2,
    if(can_collide, 'repeated', 'null_key') AS problem, count(*) AS row_count, count(DISTINCT content) AS versions
FROM key_claims k JOIN numbered_rows USING (row_id)
WHERE rule = 'pk'
GROUP BY ALL HAVING problem = 'null_key' OR row_count > 1
