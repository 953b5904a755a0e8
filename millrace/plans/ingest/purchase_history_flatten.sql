WITH bought AS (
    SELECT
        record_id, user_id, name, address,
        unnest(purchases) AS purchase,
        generate_subscripts(purchases, 1)::INT AS purchase_no
    FROM {{PURCHASE_HISTORY}}
),
items AS (
    SELECT *, unnest(purchase.items) AS item, generate_subscripts(purchase.items, 1)::INT AS item_no
    FROM bought
)
SELECT
    record_id, purchase_no, item_no, user_id, name, address.*, purchase.order_id,
    purchase.order_date, item.*
FROM items
