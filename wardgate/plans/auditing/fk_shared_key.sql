FROM (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS row_count,
        EXISTS (FROM payment_methods m WHERE m.payment_id = p.payment_id) AS parent_exists
    FROM patient_payment p
)
WHERE row_count > 1 OR NOT parent_exists
