WITH daily AS (
    SELECT
        o_orderdate::DATE AS sales_date,
        sum(o_totalprice::DECIMAL(20, 2))::DECIMAL(20, 2) AS sales_amount
    FROM orders
    WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    lag(sales_amount) OVER by_day AS prev_day_sales,
    lead(sales_amount) OVER by_day AS next_day_sales,
    (sales_amount - lag(sales_amount, 1, 0) OVER by_day)::DECIMAL(20, 2) AS sales_diff,
    avg(sales_amount) OVER by_day AS rolling_avg,
    sum(sales_amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(20, 2) AS weekly_sum
FROM daily
WINDOW by_day AS (ORDER BY sales_date)
