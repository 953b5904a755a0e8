SELECT
    CASE
        WHEN grouping(status) = 0 THEN 'status'
        WHEN grouping(movie_id) = 0 THEN 'movie'
        ELSE 'total'
    END AS section,
    status, movie_id,
    count(*) AS bookings,
    coalesce(sum(ticket_count), 0)::BIGINT AS tickets,
    coalesce(sum(ticket_price), 0)::DECIMAL(20, 2) AS revenue
FROM {{current_bookings}}
WHERE booking_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'
GROUP BY GROUPING SETS ((), (status), (movie_id))
