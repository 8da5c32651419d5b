-- The service mart's rows from what had been entered by the year-end close.
WITH visits AS (SELECT * FROM after_sales_raw WHERE coalesce(created_at < '2026-01-01', true)),
     customers AS (SELECT * FROM customers_raw WHERE coalesce(created_at < '2026-01-01', true)),
     addresses AS (SELECT * FROM customer_address WHERE coalesce(created_at < '2026-01-01', true))
SELECT *, TIMESTAMP '2026-01-01' AS last_updated, strip_accents(upper(vin)) AS vehicle
FROM {{plans/yearly_service}}
