-- The write that counts for each transaction in each batch.
SELECT *
FROM wallet_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_no ORDER BY write_id DESC) = 1
