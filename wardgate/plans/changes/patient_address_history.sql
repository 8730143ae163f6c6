WITH address_events AS (
    SELECT patient_id, NULL AS change_id, NULL AS changed_at, address FROM keyed_patients
    UNION ALL
    SELECT row_key, change_id, changed_at, max(raw)
    FROM feed_requests r JOIN request_cells USING (change_id)
    WHERE r.table_name = 'patients' AND r.op = 'update' AND column_name = 'address'
        AND row_key IN (SELECT patient_id FROM keyed_patients)
    GROUP BY ALL HAVING count(*) = 1
), openings AS (
    FROM address_events
    WINDOW w AS (PARTITION BY patient_id ORDER BY change_id NULLS FIRST)
    QUALIFY change_id IS NULL OR lower(rtrim(address, ' ')) IS DISTINCT FROM lag(lower(rtrim(address, ' '))) OVER w
)
SELECT patient_id, (row_number() OVER w)::INT AS version, address, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY patient_id ORDER BY change_id NULLS FIRST)
