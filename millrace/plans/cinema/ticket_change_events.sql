WITH states AS (
    SELECT
        batch_no, booking_id,
        CASE
            WHEN NOT is_delete THEN struct_pack(
                customer_id, movie_id, booking_date, status, ticket_count, ticket_price
            )
        END AS later
    FROM {{batch_images}}
),
changed AS (
    SELECT *, lag(later) OVER (PARTITION BY booking_id ORDER BY batch_no) AS earlier
    FROM states
    QUALIFY earlier IS DISTINCT FROM later
)
SELECT batch_no, booking_id, 'INSERT' AS change_type, earlier IS NOT NULL AS is_update, later.*
FROM changed
WHERE later IS NOT NULL
UNION ALL
SELECT batch_no, booking_id, 'DELETE', later IS NOT NULL, earlier.*
FROM changed
WHERE earlier IS NOT NULL
