WITH marks AS (
    SELECT
        batch_no,
        greatest(
            TIMESTAMP '1900-01-01',
            max(max(transaction_timestamp)) OVER (
                ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
        ) AS mark_before
    FROM wallet_transactions
    GROUP BY batch_no
)
SELECT
    write_id,
    batch_no AS run_no,
    mark_before, transaction_id, transaction_timestamp, transaction_status
FROM wallet_transactions
JOIN marks USING (batch_no)
WHERE transaction_timestamp > mark_before
