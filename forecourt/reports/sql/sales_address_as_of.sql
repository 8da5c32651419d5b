WITH chosen AS (
    SELECT vin, customer_id, invoice_date,
           (SELECT max(id) FROM customer_address a
            WHERE a.customer_id = s.customer_id AND a.created_at::DATE <= s.invoice_date) AS address_id
    FROM sales_raw s
)
SELECT chosen.*, a.city, a.province, latest.id > address_id AS superseded
FROM chosen
LEFT JOIN customer_address a ON a.id = address_id
LEFT JOIN {{plans/latest_address}} latest ON latest.customer_id = chosen.customer_id
