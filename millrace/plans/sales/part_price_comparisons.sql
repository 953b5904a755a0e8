WITH prices AS (
    SELECT p_partkey, p_retailprice::DECIMAL(20, 2) AS price
    FROM part
),
largest AS (
    SELECT o_orderkey
    FROM orders
    WHERE o_totalprice IS NOT NULL
    ORDER BY o_totalprice DESC, o_orderkey
    LIMIT 1
)
SELECT
    p_partkey, price,
    price * count(price) OVER () > sum(price) OVER () AS above_average,
    price < ALL (
        SELECT price
        FROM prices
        JOIN lineitem ON l_partkey = p_partkey
        WHERE l_orderkey = (FROM largest)
    ) AS cheaper_than_all
FROM prices
