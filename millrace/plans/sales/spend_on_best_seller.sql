WITH lines AS (
    SELECT l_orderkey, l_suppkey, l_extendedprice::DECIMAL(20, 2) AS amount
    FROM lineitem
    WHERE l_extendedprice IS NOT NULL
),
best AS (
    SELECT s_suppkey, s_name
    FROM lines
    JOIN supplier ON l_suppkey = s_suppkey
    GROUP BY s_suppkey, s_name
    ORDER BY sum(amount) DESC, s_suppkey
    LIMIT 1
)
SELECT c_custkey, c_name, s_suppkey, s_name, sum(amount)::DECIMAL(20, 2) AS amount_spent
FROM lines
JOIN best ON l_suppkey = s_suppkey
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
GROUP BY ALL
