WITH booking_days AS (
    SELECT booked_at::DATE AS booked_date, count(*) AS rows_checked,
        count(*) FILTER (len(violations) > 0) AS rows_violating
    FROM audited_appointments GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.rows_checked), 0)::BIGINT AS baseline_checked,
        coalesce(sum(b.rows_violating), 0)::BIGINT AS baseline_violating
    FROM booking_days d LEFT JOIN booking_days b ON d.booked_date - b.booked_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, rows_violating >= 10 AND rows_violating * baseline_checked > 3 * baseline_violating * rows_checked AS is_spike
FROM compared
