WITH invoices AS (
    SELECT n_name AS country, c_custkey, o_totalprice::DECIMAL(20, 2) AS amount
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
),
entries AS (
    SELECT 'invoices_by_country' AS board, country, NULL::BIGINT AS c_custkey, count(*) AS amount
    FROM invoices
    GROUP BY country
    UNION ALL
    SELECT 'best_country', country, NULL, sum(amount)
    FROM invoices
    GROUP BY country
    UNION ALL
    SELECT 'best_customer', NULL, c_custkey, sum(amount)
    FROM invoices
    WHERE c_custkey IS NOT NULL
    GROUP BY c_custkey
    UNION ALL
    SELECT DISTINCT 'top_totals', NULL, NULL, amount
    FROM invoices
    WHERE amount IS NOT NULL
)
SELECT
    board,
    row_number() OVER (
        PARTITION BY board ORDER BY amount DESC NULLS LAST, country NULLS LAST, c_custkey
    )::INT AS position,
    country, c_custkey,
    amount::DECIMAL(20, 2) AS amount
FROM entries
QUALIFY board = 'invoices_by_country' OR position <= if(board = 'top_totals', 3, 1)
