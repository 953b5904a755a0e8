SELECT
    c_custkey, c_name, c_nationkey, c_mktsegment,
    nullif(count(o_orderkey), 0) AS delivered_orders
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey AND o_orderstatus = 'F'
GROUP BY ALL
