SELECT
    n_name AS country,
    c_custkey, c_name,
    sum(o_totalprice::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_spending
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE o_totalprice IS NOT NULL
GROUP BY n_name, c_custkey, c_name
QUALIFY total_spending = max(total_spending) OVER (PARTITION BY n_name)
