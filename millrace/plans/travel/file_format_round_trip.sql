SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, *
FROM customer_feed
