WITH inserted AS (FROM ticket_bookings WHERE NOT is_delete),
completed AS (SELECT * REPLACE (if(status = 'BOOKED', 'COMPLETED', status) AS status) FROM inserted),
recounted AS (SELECT * REPLACE (3 AS ticket_count) FROM completed),
changes AS (
    SELECT 1 AS statement_no, 'INSERT' AS change_type, false AS is_update, * FROM inserted
    UNION ALL SELECT 2, 'DELETE', true, * FROM inserted WHERE status = 'BOOKED'
    UNION ALL SELECT 2, 'INSERT', true, * FROM (FROM completed EXCEPT FROM inserted)
    UNION ALL SELECT 3, 'DELETE', true, * FROM completed WHERE ticket_count IS DISTINCT FROM 3
    UNION ALL SELECT 3, 'INSERT', true, * FROM (FROM recounted EXCEPT FROM completed)
    UNION ALL SELECT 4, 'DELETE', false, * FROM recounted WHERE status = 'CANCELLED'
    UNION ALL SELECT 5, 'DELETE', false, * FROM recounted WHERE status IS DISTINCT FROM 'CANCELLED'
    UNION ALL SELECT 5, 'INSERT', false, * FROM inserted WHERE status = 'COMPLETED'
    UNION ALL SELECT 6, 'DELETE', false, * FROM inserted WHERE status = 'COMPLETED'
)
SELECT
    statement_no, write_id, change_type, is_update, booking_id, customer_id, movie_id, booking_date,
    status, ticket_count, ticket_price
FROM changes
