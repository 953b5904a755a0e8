SELECT
    emp_id,
    row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_name, emp_id) AS position,
    emp_name, dept_id, salary, hiring_date
FROM employees
WHERE (salary BETWEEN 30000 AND 90000 OR year(hiring_date) = 2021)
    AND coalesce(dept_id, 'D10') IN ('D10', 'D11', 'D12')
    AND designation <> 'Director'
    AND (emp_name LIKE 'S%' OR emp_name LIKE '%l' OR emp_name LIKE '_____')
