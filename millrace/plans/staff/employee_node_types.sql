SELECT
    emp_id,
    CASE
        WHEN direct_reports = 0 THEN 'LEAF'
        WHEN manager_id IS NULL THEN 'ROOT'
        ELSE 'INNER'
    END AS node_type,
    direct_reports, manager_name
FROM (
    SELECT
        *,
        (SELECT count(*) FROM employees r WHERE r.manager_id = e.emp_id) AS direct_reports,
        (SELECT emp_name FROM employees m WHERE m.emp_id = e.manager_id) AS manager_name
    FROM employees e
)
