WITH doubles AS (
    SELECT patient_id::VARCHAR AS old_id, (min(patient_id) OVER person)::VARCHAR AS survivor
    FROM keyed_patients
    WHERE dob IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND address IS NOT NULL
    WINDOW person AS (
        PARTITION BY dob, lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), lower(rtrim(address, ' '))
    )
    QUALIFY count(*) OVER person > 1
), moved AS (
    SELECT table_name, row_id, survivor, old_id <> survivor AS replaced,
        CASE WHEN key_size = 2 THEN lower(rtrim(row_key[3 - column_position], ' ')) END AS other
    FROM column_values LEFT JOIN doubles ON old_id = value
    WHERE column_name = 'patient_id'
)
SELECT table_name, count(row_id) AS rows_before,
    count(*) FILTER (replaced AND table_name <> 'patients') AS rows_repointed,
    count(DISTINCT coalesce(survivor || ' ' || other, row_id::VARCHAR))
        - count(*) FILTER (replaced AND table_name = 'patients') AS rows_after
FROM declared_columns LEFT JOIN moved USING (table_name)
WHERE column_name = 'patient_id'
GROUP BY table_name
