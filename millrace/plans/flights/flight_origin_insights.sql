SELECT
    booking_origin,
    count(*) AS total_bookings,
    avg(booking_complete / nullif(num_passengers, 0)) AS success_rate,
    avg(purchase_lead) AS avg_purchase_lead
FROM {{FLIGHTS}}
GROUP BY booking_origin
