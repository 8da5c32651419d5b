SELECT service_date - days_back::INT AS window_start, window_start + 7 AS window_end,
       coalesce(upper(service_type), 'UNKNOWN') AS service_type, count(*) AS visits,
       count(*) FILTER (created_at::DATE > service_date) AS late_visits
FROM after_sales_raw, range(7) AS week(days_back)
WHERE service_date IS NOT NULL
GROUP BY 1, 3
