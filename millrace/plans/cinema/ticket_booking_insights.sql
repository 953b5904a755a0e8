SELECT
    movie_id,
    count(*) AS total_bookings,
    coalesce(sum(ticket_count) FILTER (status = 'COMPLETED'), 0)::BIGINT AS total_tickets_sold,
    coalesce(sum(ticket_price) FILTER (status = 'COMPLETED'), 0)::DECIMAL(20, 2) AS total_revenue,
    count(*) FILTER (status = 'CANCELLED') AS total_cancellations
FROM (SELECT DISTINCT * EXCLUDE (write_id, batch_no) FROM {{batch_images}} WHERE NOT is_delete)
GROUP BY movie_id
