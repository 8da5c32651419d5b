WITH lags(table_name, happened, arrived) AS (
    SELECT 'sales_raw', invoice_date, created_at::DATE FROM sales_raw
    UNION ALL SELECT 'after_sales_raw', service_date, created_at::DATE FROM after_sales_raw
    UNION ALL SELECT 'address_drops', created_at::DATE, file_date FROM address_drops
)
SELECT table_name, strftime(happened, '%Y-%m') AS periode, count(*) AS row_count,
       count(*) FILTER (arrived > happened) AS late_rows,
       count(*) FILTER (date_trunc('month', arrived) > happened) AS after_month_rows,
       max(arrived - happened)::INT AS max_lag_days, avg(arrived - happened) AS mean_lag_days
FROM lags
WHERE happened IS NOT NULL AND arrived IS NOT NULL
GROUP BY ALL
