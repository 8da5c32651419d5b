WITH visits AS (SELECT * FROM after_sales_raw),
     customers AS (SELECT * FROM customers_raw),
     addresses AS (SELECT * FROM customer_address)
SELECT *, TIMESTAMP '2026-05-01' AS last_updated FROM {{plans/yearly_service}}
