SELECT
    c_custkey, c_name,
    count(o_orderkey) AS order_count,
    string_agg(o_orderstatus, ',' ORDER BY o_orderdate NULLS LAST, o_orderkey) AS statuses
FROM orders
RIGHT JOIN customer ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
