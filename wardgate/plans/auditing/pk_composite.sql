SELECT table_name, rule, key_values, count(*) AS row_count
FROM key_claims WHERE rule = 'pk' AND len(key_values) = 2
GROUP BY ALL HAVING row_count > 1 OR NOT bool_and(can_collide)
