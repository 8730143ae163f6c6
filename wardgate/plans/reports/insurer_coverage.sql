WITH covers AS (
    SELECT DISTINCT * FROM insurance_providers_patient SEMI JOIN keyed_insurers USING (provider_id)
), insured AS (
    SELECT patient_id, provider_id, count(provider_id) OVER (PARTITION BY patient_id) AS cover_count,
        (SELECT count(*) FROM keyed_visits v WHERE v.patient_id = p.patient_id) AS visit_count
    FROM keyed_patients p LEFT JOIN covers USING (patient_id)
)
SELECT i.provider_id, provider_name, count(patient_id) AS patients,
    count(*) FILTER (cover_count = 1) AS sole_cover_patients, coalesce(sum(visit_count), 0)::BIGINT AS visits,
    count(patient_id) / (SELECT nullif(count(*), 0) FROM keyed_patients) AS patient_share
FROM (SELECT provider_id, provider_name FROM keyed_insurers UNION ALL SELECT NULL, NULL) i
LEFT JOIN insured c ON c.provider_id IS NOT DISTINCT FROM i.provider_id
GROUP BY i.provider_id, provider_name
