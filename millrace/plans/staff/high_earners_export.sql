SELECT emp_id, emp_name, dept_id, salary, dept_name
FROM employees
JOIN {{DEPARTMENTS}} USING (dept_id)
WHERE salary > 50000
