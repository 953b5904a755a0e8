SELECT
    route,
    count(*) AS total_bookings,
    avg(flight_duration) AS avg_flight_duration,
    avg(length_of_stay) AS avg_stay_length
FROM {{FLIGHTS}}
GROUP BY route
