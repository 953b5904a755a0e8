WITH payments AS (
    FROM wallet_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC, write_id DESC) = 1
)
SELECT
    merchant_id, transaction_status,
    count(*) AS transactions,
    sum(
        if(isfinite(transaction_amount), transaction_amount, 0)::DECIMAL(20, 2)
    )::DECIMAL(20, 2) AS total_amount
FROM payments
GROUP BY ALL
