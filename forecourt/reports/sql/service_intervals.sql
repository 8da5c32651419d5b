WITH visits AS (
    SELECT upper(vin) AS vin, customer_id, service_date,
           nullif(service_date - lag(service_date) OVER (PARTITION BY upper(vin) ORDER BY service_date),
                  0)::INT AS gap
    FROM after_sales_raw WHERE vin IS NOT NULL AND service_date IS NOT NULL
)
SELECT vin, count(DISTINCT service_date) AS visit_days, min(service_date) AS first_service,
       max(service_date) AS last_service, min(gap) AS min_gap_days, max(gap) AS max_gap_days,
       avg(gap) AS mean_gap_days, count(DISTINCT customer_id) AS customers
FROM visits GROUP BY vin
