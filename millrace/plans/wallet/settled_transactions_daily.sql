WITH settled AS (
    SELECT
        run,
        transaction_timestamp::DATE AS transaction_date,
        transaction_amount, transaction_status
    FROM (SELECT DISTINCT batch_no AS run FROM wallet_transactions)
    JOIN wallet_transactions ON batch_no <= run
    WHERE transaction_status IN ('completed', 'refunded')
        AND transaction_id IS NOT NULL
        AND transaction_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, transaction_id ORDER BY batch_no DESC, write_id DESC
    ) = 1
)
SELECT
    transaction_date,
    sum(transaction_amount::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_amount,
    count(*) FILTER (transaction_status = 'completed') AS completed_transactions,
    count(*) FILTER (transaction_status = 'refunded') AS refunded_transactions
FROM settled
GROUP BY transaction_date, run
QUALIFY run = max(run) OVER (PARTITION BY transaction_date)
