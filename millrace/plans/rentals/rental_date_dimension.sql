WITH named AS (
    SELECT unnest([rental_period.start_date, rental_period.end_date]) AS d
    FROM {{RENTALS}}
),
days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
    FROM named
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d AS calendar_date,
    year(d)::INT AS year,
    month(d)::INT AS month,
    day(d)::INT AS day,
    quarter(d)::INT AS quarter
FROM days
