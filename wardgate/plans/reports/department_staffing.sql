WITH office AS (
    SELECT dept_id, count(*) FILTER (accountant AND NOT admin AND NOT receptionist) AS accountants,
        count(*) FILTER (admin AND NOT accountant AND NOT receptionist) AS admins,
        count(*) FILTER (receptionist AND NOT accountant AND NOT admin) AS receptionists,
        count(staff_id) - accountants - admins - receptionists AS unclear_roles
    FROM keyed_departments LEFT JOIN keyed_staff USING (dept_id) GROUP BY dept_id
), nursing AS (
    SELECT dept_id, count(id_nurse) AS nurses, coalesce(sum(caseload), 0)::BIGINT AS patients,
        max(caseload) AS max_caseload
    FROM keyed_departments LEFT JOIN (
        SELECT *, (SELECT count(*) FROM keyed_patients WHERE nurse_id = id_nurse) AS caseload FROM keyed_nurses
    ) ON department_id = dept_id
    GROUP BY dept_id
)
SELECT dept_id, department_name,
    (SELECT count(DISTINCT doctor_id) FROM department_doctor l NATURAL JOIN keyed_doctors
        WHERE l.dept_id = d.dept_id) AS doctors,
    nurses, accountants, admins, receptionists, unclear_roles, patients,
    patients / nullif(nurses, 0) AS patients_per_nurse, max_caseload
FROM keyed_departments d JOIN office USING (dept_id) JOIN nursing USING (dept_id)
