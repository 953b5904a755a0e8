WITH images AS (
    SELECT batch_no, batch_no = min(batch_no) OVER (PARTITION BY transaction_id) AS is_first
    FROM {{batch_images}}
)
SELECT
    batch_no AS version,
    'merge' AS operation,
    count(*) FILTER (is_first) AS rows_inserted,
    count(*) FILTER (NOT is_first) AS rows_updated,
    (sum(count(*) FILTER (is_first)) OVER (ORDER BY batch_no))::BIGINT AS rows_held
FROM (SELECT DISTINCT batch_no FROM wallet_transactions)
LEFT JOIN images USING (batch_no)
GROUP BY batch_no
