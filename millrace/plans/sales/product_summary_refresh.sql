SELECT l_partkey, sum(l_quantity) AS total_quantity, sum(l_extendedprice) AS total_revenue
FROM lineitem
GROUP BY l_partkey
