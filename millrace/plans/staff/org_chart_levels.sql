-- Everyone has one manager, so a descent can only come back to its own root.
WITH RECURSIVE chart AS (
    SELECT emp_id AS root_id, emp_id, 1 AS lvl
    FROM employees
    WHERE designation = 'CTO'
    UNION ALL
    SELECT root_id, e.emp_id, lvl + 1
    FROM chart
    JOIN employees e ON e.manager_id = chart.emp_id AND e.emp_id <> root_id
)
SELECT root_id, emp_id, emp_name, manager_id, designation, lvl
FROM chart
JOIN employees USING (emp_id)
