SELECT * EXCLUDE (write_id, batch_no)
FROM {{batch_images}}
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY transaction_id)
