SELECT
    emp_id, dept_id, salary,
    row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST, emp_id) AS row_num,
    rank() OVER by_pay AS pay_rank,
    dense_rank() OVER by_pay AS dense_pay_rank,
    dense_pay_rank <= 2 AS in_top_two,
    sum(salary) OVER (PARTITION BY dept_id)::BIGINT AS dept_total,
    avg(salary) OVER (PARTITION BY dept_id) AS dept_avg
FROM employees
WINDOW by_pay AS (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST)
