SELECT *, EXISTS (FROM patients_doctors c
    WHERE c.patient_id = t.patient_id AND c.doctor_id IS NOT NULL) AS has_care_team
FROM (
    SELECT patient_id, doctor_id, count(DISTINCT medical_record_id) AS visits, min(visit_date) AS first_visit,
        max(visit_date) AS last_visit
    FROM keyed_visits JOIN medic_doctors ON medic_record_id = medical_record_id
    WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL
    GROUP BY ALL
) t ANTI JOIN patients_doctors USING (patient_id, doctor_id)
