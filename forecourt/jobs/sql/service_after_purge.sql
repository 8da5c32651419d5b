-- The service mart's rows from all of today's rows but the purged visits.
WITH visits AS (SELECT * FROM after_sales_raw WHERE service_date >= '2022-01-01'),
     customers AS (SELECT * FROM customers_raw),
     addresses AS (SELECT * FROM customer_address)
SELECT *, TIMESTAMP '2026-05-01' AS last_updated, strip_accents(upper(vin)) AS vehicle
FROM {{plans/yearly_service}}
