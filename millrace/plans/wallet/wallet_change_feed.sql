WITH images AS (
    SELECT *, lag(batch_no) OVER history AS earlier, lead(batch_no) OVER history AS later
    FROM {{batch_images}}
    WINDOW history AS (PARTITION BY transaction_id ORDER BY batch_no)
)
SELECT
    batch_no AS commit_version,
    transaction_id,
    if(earlier IS NULL, 'insert', 'update_postimage') AS change_type,
    wallet_id, merchant_id, transaction_amount, transaction_timestamp, transaction_status
FROM images
UNION ALL
SELECT
    later, transaction_id, 'update_preimage', wallet_id, merchant_id, transaction_amount,
    transaction_timestamp, transaction_status
FROM images
WHERE later IS NOT NULL
