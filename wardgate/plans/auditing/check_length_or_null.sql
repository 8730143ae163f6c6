SELECT table_name, row_key, rule, length(rtrim(checked_values[1], ' '))::INT AS length
FROM check_results WHERE NOT outcome AND rule = 'chk_credit_card_length'
