SELECT c_custkey, c_name, EXISTS (FROM orders WHERE o_custkey = c_custkey) AS has_orders
FROM customer
WHERE c_custkey NOT IN (
    SELECT o_custkey
    FROM orders
    JOIN lineitem ON l_orderkey = o_orderkey
    JOIN part ON p_partkey = l_partkey
    WHERE p_brand = 'Brand#1'
)
