SELECT *, CASE WHEN len(linked_patients) = 0 THEN 'no_link' WHEN patient_id IS NULL THEN 'link_only'
    WHEN NOT list_contains(linked_patients, patient_id) THEN 'other_patient' ELSE 'extra_patient' END AS problem
FROM (
    SELECT prescription_id, p.patient_id, list_sort(list_distinct(list(l.patient_id))) AS linked_patients
    FROM keyed_prescriptions p LEFT JOIN prescriptions_patient l USING (prescription_id)
    GROUP BY ALL
)
WHERE linked_patients <> list_distinct([patient_id])
