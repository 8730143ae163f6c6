SELECT v.folded_diagnosis AS diagnosis, count(DISTINCT v.medical_record_id) AS index_visits,
    count(DISTINCT v.medical_record_id) FILTER (later.visit_date IS NOT NULL) AS returned,
    count(DISTINCT v.medical_record_id) FILTER (later.folded_diagnosis = v.folded_diagnosis) AS returned_same_diagnosis,
    returned / index_visits AS return_rate
FROM keyed_visits v
LEFT JOIN keyed_visits later
    ON later.patient_id = v.patient_id AND later.visit_date > v.visit_date AND later.visit_date <= v.visit_date + 30
WHERE v.patient_id IS NOT NULL AND v.folded_diagnosis IS NOT NULL AND v.visit_date <= DATE '2024-12-01'
GROUP BY v.folded_diagnosis
