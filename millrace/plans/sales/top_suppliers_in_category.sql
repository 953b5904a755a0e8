SELECT
    row_number() OVER (ORDER BY count(DISTINCT p_partkey) DESC, s_suppkey)::INT AS position,
    s_suppkey, s_name,
    count(DISTINCT p_partkey) AS product_count
FROM lineitem
JOIN part ON l_partkey = p_partkey
JOIN supplier ON l_suppkey = s_suppkey
WHERE p_type = 'PROMO'
GROUP BY s_suppkey, s_name
QUALIFY position <= 10
