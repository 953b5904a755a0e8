SELECT
    l_suppkey,
    sum(
        l_extendedprice::DECIMAL(20, 2)
    ) FILTER (l_suppkey IS NOT NULL)::DECIMAL(20, 2) AS total_revenue
FROM lineitem
GROUP BY l_suppkey
