WITH lines AS (
    SELECT *, l_extendedprice / nullif(l_quantity, 0) AS unit_price
    FROM lineitem
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate DESC NULLS LAST,
            l_extendedprice DESC NULLS LAST,
            l_quantity DESC NULLS LAST,
            l_suppkey DESC NULLS LAST
    ) = 1
)
SELECT
    l_orderkey, l_linenumber, l_suppkey, l_extendedprice,
    year(l_shipdate)::INT AS ship_year,
    month(l_shipdate)::INT AS ship_month,
    CASE
        WHEN unit_price >= 100 THEN 'High'
        WHEN unit_price >= 50 THEN 'Medium'
        ELSE 'Low'
    END AS price_category,
    s_name, s_nationkey
FROM lines
JOIN supplier ON l_suppkey = s_suppkey
