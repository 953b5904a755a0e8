SELECT n_name AS country, p_type AS category, count(*) AS purchases
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN part ON l_partkey = p_partkey
GROUP BY n_name, p_type
QUALIFY purchases = max(purchases) OVER (PARTITION BY n_name)
