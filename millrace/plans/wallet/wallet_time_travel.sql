WITH reads AS (
    SELECT 'by_version' AS read_kind, max(batch_no) AS version
    FROM wallet_transactions
    WHERE batch_no <= 2
    UNION ALL
    SELECT 'by_time', max(batch_no)
    FROM wallet_transactions
    WHERE TIMESTAMP '2024-03-01' + to_days(batch_no) <= TIMESTAMP '2024-03-05 12:00:00'
)
SELECT read_kind, transaction_id, version, merchant_id, transaction_amount, transaction_status
FROM reads
JOIN {{batch_images}} ON batch_no <= version
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY read_kind, transaction_id)
