WITH yearly AS (
    SELECT upper(vin) AS vin, year(service_date) AS year,
           CASE WHEN count(*) >= 11 THEN 'HIGH' WHEN count(*) >= 5 THEN 'MED' ELSE 'LOW' END AS priority
    FROM after_sales_raw
    WHERE service_ticket IS NOT NULL AND vin IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT coalesce(b.year, a.year + 1) AS year, coalesce(a.priority, 'NONE') AS from_priority,
           coalesce(b.priority, 'NONE') AS to_priority
    FROM yearly a FULL JOIN yearly b ON a.vin = b.vin AND a.year + 1 = b.year
)
SELECT printf('%04d', year) AS periode, from_priority, to_priority, count(*) AS vehicles
FROM pairs
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY ALL
