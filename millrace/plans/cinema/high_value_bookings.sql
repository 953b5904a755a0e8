SELECT
    booking_id, customer_id, movie_id, ticket_count, ticket_price,
    (ticket_count * ticket_price)::DECIMAL(20, 2) AS total_price,
    coalesce(total_price > 50, false) AS high_value
FROM {{current_bookings}}
WHERE status = 'COMPLETED'
