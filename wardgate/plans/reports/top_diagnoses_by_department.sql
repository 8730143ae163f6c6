SELECT dept_id, (row_number() OVER (PARTITION BY dept_id ORDER BY visits DESC, diagnosis))::INT AS diagnosis_rank,
    diagnosis, visits, visits / sum(visits) OVER (PARTITION BY dept_id) AS visit_share
FROM (
    SELECT dept_id, folded_diagnosis AS diagnosis, count(DISTINCT medical_record_id) AS visits
    FROM keyed_visits
    JOIN medic_doctors ON medic_record_id = medical_record_id
    JOIN department_doctor USING (doctor_id)
    JOIN keyed_departments USING (dept_id)
    WHERE folded_diagnosis IS NOT NULL
    GROUP BY ALL
)
QUALIFY diagnosis_rank <= 5
