SELECT table_name, row_key, rule, checked_values FROM check_results WHERE NOT outcome AND rule = 'chk_status'
