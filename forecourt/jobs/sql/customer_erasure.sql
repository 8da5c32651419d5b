WITH own_rows AS (
    SELECT id AS customer_id, created_at::DATE AS day, true AS is_customer FROM customers_raw
    UNION ALL SELECT customer_id, created_at::DATE, false FROM customer_address
), activity AS (
    SELECT customer_id, max(day) AS last_activity
    FROM (SELECT customer_id, day FROM own_rows
          UNION ALL SELECT customer_id, invoice_date FROM sales_raw
          UNION ALL SELECT customer_id, service_date FROM after_sales_raw)
    GROUP BY customer_id
)
SELECT customer_id, last_activity, count(*) FILTER (is_customer) AS customer_rows,
       count(*) FILTER (NOT is_customer) AS address_rows, coalesce(max(mart_rows), 0) AS mart_rows
FROM own_rows JOIN activity USING (customer_id)
LEFT JOIN {{plans/mart_rows_per_customer}} USING (customer_id)
WHERE last_activity < '2023-05-01'
GROUP BY customer_id, last_activity
