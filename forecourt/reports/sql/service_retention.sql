WITH sold AS (
    SELECT upper(vin) AS vin, min(invoice_date) AS sale_day, strftime(sale_day, '%Y-%m') AS cohort
    FROM sales_raw WHERE vin IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1
), cohorts AS (
    SELECT cohort, count(*) AS vehicles_sold FROM sold GROUP BY cohort
)
SELECT cohort, ((service_date - sale_day) // 365 + 1)::INT AS ownership_year, vehicles_sold,
       count(DISTINCT sold.vin) AS vehicles_serviced, vehicles_serviced / vehicles_sold AS retention
FROM sold JOIN cohorts USING (cohort) JOIN after_sales_raw v ON upper(v.vin) = sold.vin
WHERE service_date >= sale_day
GROUP BY 1, 2, 3
