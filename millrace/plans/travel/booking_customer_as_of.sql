WITH versions AS (
    SELECT *
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY file_date DESC, customer_address DESC NULLS LAST, email DESC NULLS LAST
    ) = 1
)
SELECT booking_id, b.customer_id, booking_date, valid_from, customer_address, email
FROM travel_bookings b
ASOF LEFT JOIN versions v ON b.customer_id = v.customer_id AND booking_date >= valid_from
