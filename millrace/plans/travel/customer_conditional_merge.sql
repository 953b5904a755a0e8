-- Steps through each customer's accepted rows one day after the other.
WITH RECURSIVE accepted AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_date) AS step
    FROM (
        FROM customer_feed
        WHERE customer_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY customer_id, file_date) = 1
    )
),
states AS (
    SELECT
        step, customer_id, customer_address, valid_from,
        {'name': customer_name, 'email': email, 'phone': phone_number, 'day': NULL::DATE} AS held
    FROM accepted
    WHERE step = 1
    UNION ALL
    SELECT
        a.step, s.customer_id, s.customer_address, s.valid_from,
        if(
            held.name <> customer_name OR held.email <> a.email OR held.phone <> phone_number,
            {'name': customer_name, 'email': a.email, 'phone': phone_number, 'day': file_date},
            held
        )
    FROM states s
    JOIN accepted a ON a.customer_id = s.customer_id AND a.step = s.step + 1
)
SELECT
    customer_id,
    held.name AS customer_name,
    held.email AS email,
    held.phone AS phone_number,
    customer_address, valid_from,
    held.day AS updated_on
FROM states
QUALIFY step = max(step) OVER (PARTITION BY customer_id)
