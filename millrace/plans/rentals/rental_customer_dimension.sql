WITH daily AS (
    SELECT *, [customer_name, email, phone_number] AS tracked
    FROM customer_feed
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, file_date
        ORDER BY customer_name DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST
    ) = 1
),
versions AS (
    SELECT *
    FROM daily
    QUALIFY lag(tracked) OVER (PARTITION BY customer_id ORDER BY file_date) IS DISTINCT FROM tracked
)
SELECT
    customer_id,
    file_date AS effective_date,
    row_number() OVER (ORDER BY file_date, customer_id) AS customer_key,
    customer_name, email, phone_number,
    lead(file_date) OVER history AS end_date,
    lead(file_date) OVER history IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY file_date)
