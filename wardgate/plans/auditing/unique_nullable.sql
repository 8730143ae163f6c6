SELECT table_name, rule, key_values, count(*) AS row_count
FROM key_claims WHERE rule <> 'pk' AND table_name = 'staff'
GROUP BY ALL HAVING row_count > 1
