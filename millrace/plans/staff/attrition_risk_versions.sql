SELECT
    unnest([0, 1]) AS version,
    emp_id, age, dept_id, designation, salary, job_satisfaction,
    unnest([1, 2])::BIGINT AS copies
FROM employees
WHERE attrition = 'Yes' AND job_satisfaction < 3
