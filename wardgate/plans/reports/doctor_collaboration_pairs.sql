WITH attended AS (
    SELECT *, count(*) OVER (PARTITION BY doctor_id) AS visits
    FROM (SELECT DISTINCT * FROM medic_doctors WHERE medic_record_id IS NOT NULL)
)
SELECT a.doctor_id AS doctor_id_a, b.doctor_id AS doctor_id_b, count(*) AS shared_visits,
    count(*) / (a.visits + b.visits - count(*)) AS overlap,
    EXISTS (
        FROM department_doctor x JOIN department_doctor y USING (dept_id)
        WHERE x.doctor_id = a.doctor_id AND y.doctor_id = b.doctor_id
    ) AS same_department
FROM attended a JOIN attended b USING (medic_record_id)
WHERE a.doctor_id < b.doctor_id
GROUP BY a.doctor_id, b.doctor_id, a.visits, b.visits HAVING shared_visits >= 2
