SELECT
    customer_id, file_date, customer_name, customer_address, phone_number, email, valid_from,
    CASE
        WHEN valid_to = DATE '9999-12-31'
            AND lead(file_date) OVER history IS NOT NULL THEN lead(valid_from) OVER history
        ELSE valid_to
    END AS valid_to
FROM customer_feed
WHERE customer_id IS NOT NULL AND file_date IN {{sound_dates}}
WINDOW history AS (PARTITION BY customer_id ORDER BY file_date)
