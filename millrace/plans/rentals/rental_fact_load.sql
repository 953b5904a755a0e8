WITH rentals AS (
    SELECT
        record_id, file_date, rental_id, customer_id, amount, quantity, car.*, rental_period.*,
        rental_location.*
    FROM {{RENTALS}}
),
valid AS (
    SELECT *, (end_date - start_date)::INT AS days, (amount * quantity)::DECIMAL(20, 2) AS total
    FROM rentals
    WHERE COLUMNS(*) IS NOT NULL
),
cars AS (
    SELECT make, model, year, min(car_id) AS car_id
    FROM {{CARS}}
    GROUP BY ALL
),
places AS (
    SELECT location_name, min(location_id) AS location_id
    FROM {{LOCATIONS}}
    GROUP BY ALL
),
customers AS (
    SELECT customer_id, min(file_date) AS first_listed
    FROM customer_feed
    GROUP BY ALL
)
SELECT
    record_id, rental_id,
    if(first_listed <= file_date, customer_id, NULL) AS customer_id,
    car_id,
    pickup.location_id AS pickup_location_id,
    dropoff.location_id AS dropoff_location_id,
    strftime(start_date, '%Y%m%d')::INT AS start_date_key,
    strftime(end_date, '%Y%m%d')::INT AS end_date_key,
    amount, quantity,
    days AS rental_duration_days,
    total AS total_rental_amount,
    (
        sign(total) * sign(days) * (
            (abs(total * 200)::HUGEINT + abs(days)) // nullif(2 * abs(days), 0)
        ) * 0.01
    )::DECIMAL(20, 2) AS average_daily_rental_amount,
    days > 7 AS is_long_rental
FROM valid
JOIN cars USING (make, model, year)
LEFT JOIN customers USING (customer_id)
LEFT JOIN places pickup ON pickup.location_name = pickup_location
LEFT JOIN places dropoff ON dropoff.location_name = dropoff_location
