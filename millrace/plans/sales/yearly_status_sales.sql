SELECT
    year(l_shipdate)::INT AS sales_year,
    l_linestatus AS status,
    sum(l_extendedprice) AS total_sales,
    count(DISTINCT l_orderkey) AS total_orders,
    avg(l_extendedprice) AS average_sales
FROM lineitem
GROUP BY ALL
