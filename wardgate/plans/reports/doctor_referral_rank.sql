WITH RECURSIVE moves AS (
    SELECT lag(doctor_id) OVER (PARTITION BY patient_id ORDER BY appointment_date, appointment_id) AS source,
        doctor_id AS target
    FROM keyed_appointments
    WHERE completed AND patient_id IS NOT NULL AND doctor_id IS NOT NULL AND appointment_date IS NOT NULL
    QUALIFY source <> target
), ranked AS (
    SELECT doctor_id, (SELECT count(*) FROM moves WHERE target = doctor_id) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = doctor_id) AS moves_out, count(*) OVER () AS n
    FROM (SELECT source AS doctor_id FROM moves UNION SELECT target FROM moves)
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM ranked
    UNION ALL
    SELECT doctor_id, moves_in, moves_out, n, iteration + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score / moves_out) AS received FROM moves JOIN scores ON doctor_id = source GROUP BY ALL
    ) ON target = doctor_id
    WHERE iteration < 20
)
SELECT doctor_id, moves_in, moves_out, score FROM scores WHERE iteration = 20
