SELECT rental_location.pickup_location, car.make, count(*) AS rentals, avg(amount) AS avg_amount
FROM {{RENTALS}}
WHERE quantity > 0 AND (car.year > 2020 OR amount > 200)
GROUP BY ALL
