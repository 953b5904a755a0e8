SELECT
    'payments' AS table_name,
    'upsert' AS write_mode,
    count(*) AS rows_stored,
    sum(transaction_amount::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_amount
FROM {{wallet_transactions_upsert}}
UNION ALL
SELECT 'payment_writes', 'append', count(*), sum(transaction_amount::DECIMAL(20, 2))::DECIMAL(20, 2)
FROM wallet_transactions
UNION ALL
SELECT
    'settled_daily', 'overwrite',
    count(DISTINCT transaction_timestamp::DATE),
    sum(transaction_amount::DECIMAL(20, 2))::DECIMAL(20, 2)
FROM (
    SELECT *
    FROM wallet_transactions
    WHERE transaction_status IN ('completed', 'refunded')
        AND transaction_id IS NOT NULL
        AND transaction_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_no DESC, write_id DESC
    ) = 1
)
