SELECT
    message_id, id, name,
    lower(category) AS category,
    if(
        lower(category) = 'category a', round_even(price::DOUBLE * 50, 0) / 100, price::DOUBLE
    ) AS price,
    last_updated
FROM {{PRODUCTS}}
