SELECT item, count(*) AS total_count
FROM {{ORDER_EVENTS}}
WHERE item IS NOT NULL
GROUP BY item
