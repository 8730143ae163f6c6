WITH items AS (
    SELECT (v.patient_id, visit_date) AS case_id, folded_diagnosis AS diagnosis, medication
    FROM keyed_visits v LEFT JOIN keyed_prescriptions p ON p.patient_id = v.patient_id AND date_prescribed = visit_date
    WHERE v.patient_id IS NOT NULL AND visit_date IS NOT NULL AND folded_diagnosis IS NOT NULL
)
SELECT diagnosis, medication, cases, cases / with_diagnosis AS confidence,
    confidence / (with_medication / (SELECT count(DISTINCT case_id) FROM items)) AS lift
FROM (SELECT diagnosis, medication, count(DISTINCT case_id) AS cases FROM items GROUP BY ALL)
JOIN (SELECT diagnosis, count(DISTINCT case_id) AS with_diagnosis FROM items GROUP BY ALL) USING (diagnosis)
JOIN (SELECT medication, count(DISTINCT case_id) AS with_medication FROM items GROUP BY ALL) USING (medication)
WHERE cases >= 5
