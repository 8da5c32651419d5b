SELECT DISTINCT ON (customer_id) customer_id, id, address, city, province
FROM (SELECT * FROM customer_address UNION ALL BY NAME SELECT * FROM {{plans/clean_text}})
WHERE id IS NOT NULL AND customer_id IS NOT NULL
ORDER BY customer_id, id DESC, address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST
