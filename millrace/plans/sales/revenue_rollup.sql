SELECT
    (2 - grouping(sales_year) - grouping(l_suppkey))::INT AS level,
    sales_year, l_suppkey,
    count(*) AS line_count,
    sum(l_extendedprice::DECIMAL(20, 2))::DECIMAL(20, 2) AS revenue
FROM (SELECT *, year(l_shipdate)::INT AS sales_year FROM lineitem)
GROUP BY ROLLUP (sales_year, l_suppkey)
