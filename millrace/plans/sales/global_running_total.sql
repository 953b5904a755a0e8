SELECT
    o_orderkey, amount,
    row_number() OVER (ORDER BY amount DESC, o_orderkey) AS position,
    sum(amount) OVER (ORDER BY amount DESC)::DECIMAL(28, 2) AS running_sum,
    sum(amount) OVER (
        ORDER BY amount RANGE BETWEEN 100 PRECEDING AND 200 FOLLOWING
    )::DECIMAL(28, 2) AS range_sum
FROM (SELECT o_orderkey, o_totalprice::DECIMAL(20, 2) AS amount FROM orders)
WHERE amount IS NOT NULL
