WITH images AS (
    SELECT *, transaction_amount::DECIMAL(20, 2) AS amount
    FROM wallet_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_no ORDER BY write_id DESC) = 1
)
SELECT
    merchant_id,
    coalesce(
        sum(amount) FILTER (transaction_status = 'completed'), 0
    )::DECIMAL(20, 2) AS total_sales,
    coalesce(
        sum(-amount) FILTER (transaction_status = 'refunded'), 0
    )::DECIMAL(20, 2) AS total_refunds,
    (total_sales + total_refunds)::DECIMAL(20, 2) AS net_sales
FROM images
GROUP BY merchant_id
