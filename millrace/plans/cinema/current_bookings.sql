-- The last write of each booking, unless it is a delete.
SELECT *
FROM ticket_bookings
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY batch_no DESC, write_id DESC) = 1
    AND NOT is_delete
