SELECT
    booking_type, customer_id,
    sum(amount - discount)::BIGINT AS total_amount_sum,
    sum(quantity)::BIGINT AS total_quantity_sum
FROM travel_bookings
SEMI JOIN customer_feed USING (file_date, customer_id)
WHERE quantity > 0 AND file_date IN {{sound_dates}}
GROUP BY ALL
