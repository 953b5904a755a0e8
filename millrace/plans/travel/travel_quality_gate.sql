WITH dates AS (
    SELECT file_date
    FROM travel_bookings
    UNION
    SELECT file_date
    FROM customer_feed
),
bookings AS (
    SELECT
        file_date,
        'bookings' AS dataset,
        count(copies) AS row_count,
        0::BIGINT AS has_rows,
        count(copies) FILTER (copies > 1) AS unique_booking_id,
        count(copies) FILTER (customer_id IS NULL) AS complete_customer_id,
        count(copies) FILTER (amount IS NULL) AS complete_amount,
        count(copies) FILTER (amount < 0) AS nonnegative_amount,
        count(copies) FILTER (quantity < 0) AS nonnegative_quantity,
        count(copies) FILTER (discount < 0) AS nonnegative_discount
    FROM dates
    LEFT JOIN (
        SELECT *, count(booking_id) OVER (PARTITION BY file_date, booking_id) AS copies
        FROM travel_bookings
    ) USING (file_date)
    GROUP BY file_date
),
customers AS (
    SELECT
        file_date,
        'customers' AS dataset,
        count(copies) AS row_count,
        0::BIGINT AS has_rows,
        count(copies) FILTER (copies > 1) AS unique_customer_id,
        count(copies) FILTER (customer_name IS NULL) AS complete_customer_name,
        count(copies) FILTER (customer_address IS NULL) AS complete_customer_address,
        count(copies) FILTER (email IS NULL) AS complete_email
    FROM dates
    LEFT JOIN (
        SELECT *, count(customer_id) OVER (PARTITION BY file_date, customer_id) AS copies
        FROM customer_feed
    ) USING (file_date)
    GROUP BY file_date
),
checks AS (
    FROM (
        UNPIVOT bookings
            ON COLUMNS(
                * EXCLUDE (file_date, dataset, row_count)
            ) INTO NAME check_name VALUE bad_rows
    )
    UNION ALL
    FROM (
        UNPIVOT customers
            ON COLUMNS(
                * EXCLUDE (file_date, dataset, row_count)
            ) INTO NAME check_name VALUE bad_rows
    )
)
SELECT
    file_date, dataset, check_name, row_count, bad_rows,
    if(check_name = 'has_rows', row_count > 0, bad_rows = 0) AS passed
FROM checks
