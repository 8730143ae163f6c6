WITH listed(parent_table, id, value) AS (
    SELECT 'departments', * FROM department_location
    UNION ALL SELECT 'patients', * FROM patient_phone
    UNION ALL SELECT 'reviews', * FROM reviews_comment
), spellings AS (
    SELECT parent_table, id, min(value) AS value FROM listed GROUP BY parent_table, id, lower(rtrim(value, ' '))
)
SELECT parent_table, id AS parent_id, list_sort(list_distinct(list(value))) AS nested_values
FROM parent_rows LEFT JOIN spellings USING (parent_table, id)
WHERE parent_table IN ('departments', 'patients', 'reviews') AND id IS NOT NULL
GROUP BY ALL
