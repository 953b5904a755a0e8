SELECT
    'employee_name_not_null' AS constraint_name,
    count(*) AS rows_checked,
    count(*) FILTER (emp_name IS NULL) AS violations
FROM employees
UNION ALL
SELECT 'employee_salary_check', count(*), count(*) FILTER (salary <= 1000)
FROM employees
UNION ALL
SELECT
    'employee_manager_fk',
    count(*),
    count(manager_id) FILTER (manager_id NOT IN (SELECT emp_id FROM employees))
FROM employees
UNION ALL
SELECT 'booking_pk', count(*), count(*) FILTER (copies <> 1)
FROM (SELECT count(booking_id) OVER (PARTITION BY booking_id) AS copies FROM travel_bookings)
UNION ALL
SELECT 'movie_title_unique', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(title) OVER (PARTITION BY title) AS copies FROM movies)
UNION ALL
SELECT
    'rating_movie_fk',
    count(*),
    count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))
FROM movie_ratings
