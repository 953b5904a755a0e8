WITH sales AS (
    SELECT *
    FROM {{SALES}}
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY file_date DESC, record_id DESC) = 1
),
merchants AS (
    SELECT *
    FROM {{MERCHANTS}}
    QUALIFY row_number() OVER (PARTITION BY merchant_id, file_date ORDER BY record_id DESC) = 1
)
SELECT
    sale_id, sale_date, product_id, quantity_sold, total_sale_amount, merchant_id, merchant_name,
    merchant_category, merchant_country,
    file_date AS loaded_on
FROM sales
LEFT JOIN merchants USING (merchant_id, file_date)
