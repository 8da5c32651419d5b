WITH days AS (
    SELECT upper(vin) AS vin, service_date, count(*) AS visits
    FROM after_sales_raw WHERE vin IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, service_date - lag(service_date) OVER (PARTITION BY vin ORDER BY service_date) AS gap
    FROM days
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY vin ORDER BY service_date) AS episode
    FROM marked
)
SELECT vin, min(service_date) AS first_service, max(service_date) AS last_service,
       sum(visits)::BIGINT AS visit_rows
FROM numbered
GROUP BY vin, episode
HAVING count(*) > 1
