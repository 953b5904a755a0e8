-- The write that counts for each booking in each batch.
SELECT *
FROM ticket_bookings
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id, batch_no ORDER BY write_id DESC) = 1
