SELECT
    * EXCLUDE (file_date, texts),
    if(flight_day IN ('Sat', 'Sun'), 1, 0) AS is_weekend,
    CASE
        WHEN purchase_lead < 7 THEN 'Last-Minute'
        WHEN purchase_lead BETWEEN 7 AND 29 THEN 'Short-Term'
        ELSE 'Long-Term'
    END AS lead_time_category,
    booking_complete / nullif(num_passengers, 0) AS booking_success_rate
FROM {{FLIGHTS}}
