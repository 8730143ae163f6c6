SELECT table_name, value::BIGINT AS patient_id, count(*) AS row_count
FROM unmatched_references WHERE parent_table = 'patients' AND value IS NOT NULL
GROUP BY ALL
