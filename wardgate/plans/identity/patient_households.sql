WITH RECURSIVE numbers AS (
    FROM (SELECT DISTINCT patient_id, lower(rtrim(phone_number, ' ')) AS number FROM patient_phone)
    WHERE number <> '' AND patient_id IN (SELECT patient_id FROM patients)
    QUALIFY count(*) OVER (PARTITION BY number) <= 20
), reachable AS (
    SELECT patient_id, patient_id AS relative FROM patients WHERE patient_id IS NOT NULL
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reachable r JOIN numbers a ON a.patient_id = r.relative JOIN numbers b USING (number)
)
SELECT patient_id, min(relative) AS household_id, count(DISTINCT relative) AS household_size FROM reachable GROUP BY ALL
