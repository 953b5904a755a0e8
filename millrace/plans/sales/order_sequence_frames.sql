SELECT
    o_orderkey,
    o_totalprice::DECIMAL(20, 2) AS amount,
    sum(amount) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)::DECIMAL(28, 2) AS previous_sum,
    sum(amount) OVER (w ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)::DECIMAL(28, 2) AS next_sum,
    sum(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)::DECIMAL(28, 2) AS moving_sum,
    sum(amount) OVER (w ROWS UNBOUNDED PRECEDING)::DECIMAL(28, 2) AS sum_so_far,
    sum(amount) OVER (
        w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )::DECIMAL(28, 2) AS remaining_sum
FROM orders
WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
WINDOW w AS (ORDER BY o_orderdate, o_orderkey)
