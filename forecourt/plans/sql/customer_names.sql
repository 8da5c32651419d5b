-- The newest name of each customer who has one.
SELECT id AS customer_id,
       first(name ORDER BY created_at DESC NULLS LAST, name DESC) AS customer_name
FROM customers_raw
WHERE id IS NOT NULL AND name IS NOT NULL
GROUP BY id
