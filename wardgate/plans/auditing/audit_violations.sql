SELECT table_name, row_key[1]::BIGINT AS key_1, row_key[2] AS key_2, violations
FROM audited_rows WHERE len(violations) > 0
