WITH stored AS (
    WITH visits AS (SELECT * FROM after_sales_raw WHERE coalesce(created_at < '2026-02-01', true)),
         customers AS (SELECT * FROM customers_raw WHERE coalesce(created_at < '2026-02-01', true)),
         addresses AS (SELECT * FROM customer_address WHERE coalesce(created_at < '2026-02-01', true))
    SELECT periode, strip_accents(upper(vin)) AS vehicle, vin FROM {{plans/yearly_service}}
), touched AS (
    SELECT DISTINCT strftime(service_date, '%Y') AS periode, strip_accents(upper(vin)) AS vehicle,
           TIMESTAMP '2026-05-01' AS stamp
    FROM after_sales_raw
    WHERE customer_id IS NOT NULL AND (created_at >= '2026-02-01' OR customer_id IN (
        SELECT customer_id FROM customer_address WHERE created_at >= '2026-02-01'
        UNION SELECT id FROM customers_raw WHERE created_at >= '2026-02-01' AND name IS NOT NULL))
), whole AS (
    SELECT *, strip_accents(upper(vin)) AS vehicle FROM {{jobs/service_yearly}}
)
SELECT periode, coalesce(stored.vin, whole.vin) AS vin, customer_name, address, count_service,
       priority, coalesce(stamp, TIMESTAMP '2026-02-01') AS last_updated
FROM whole LEFT JOIN stored USING (periode, vehicle) LEFT JOIN touched USING (periode, vehicle)
