WITH inserted AS (
    SELECT * REPLACE (coalesce(hiring_date, DATE '2021-01-01') AS hiring_date)
    FROM employees
),
revised AS (
    SELECT
        emp_id, emp_name,
        if(is_new, 25, age) AS age,
        hiring_date,
        if(is_new, 80000, salary * 1.2)::DECIMAL(14, 2) AS salary,
        attrition
    FROM (
        SELECT *, hiring_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-10' AS is_new
        FROM inserted
    )
)
SELECT *
FROM revised
WHERE (attrition = 'Yes' AND salary < 60000) IS NOT TRUE
