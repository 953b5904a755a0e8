SELECT
    movie_id,
    sum(ticket_count)::BIGINT AS total_tickets,
    avg(ticket_price) AS avg_ticket_price,
    sum(ticket_count * ticket_price)::DECIMAL(20, 2) AS total_revenue,
    CASE
        WHEN total_revenue > 100 THEN 'Blockbuster'
        WHEN total_revenue > 50 THEN 'Hit'
        ELSE 'Average'
    END AS movie_category
FROM {{current_bookings}}
GROUP BY movie_id
