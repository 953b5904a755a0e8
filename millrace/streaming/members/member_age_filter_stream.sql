SELECT message_id, row_key, name, age
FROM {{MEMBERS}}
WHERE age > 25
