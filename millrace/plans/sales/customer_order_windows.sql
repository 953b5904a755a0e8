SELECT
    o_orderkey, o_custkey, amount,
    sum(amount) OVER by_date::DECIMAL(20, 2) AS running_sum,
    min(amount) OVER by_date AS running_min,
    max(amount) OVER by_date AS running_max,
    sum(amount) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(20, 2) AS week_sum,
    lag(amount) OVER in_order AS previous_amount,
    lead(amount) OVER in_order AS next_amount,
    sum(amount) OVER (
        in_order ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )::DECIMAL(20, 2) AS neighbour_sum,
    (sum(amount) OVER (PARTITION BY o_custkey) - amount)::DECIMAL(20, 2) AS others_sum
FROM (SELECT *, o_totalprice::DECIMAL(20, 2) AS amount FROM orders)
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND amount IS NOT NULL
WINDOW by_date AS (PARTITION BY o_custkey ORDER BY o_orderdate),
    in_order AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
