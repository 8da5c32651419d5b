WITH totals AS (
    SELECT model, periode, date_trunc('month', invoice_date) AS month, sum(price)::BIGINT AS revenue
    FROM {{plans/counted_sales}} GROUP BY ALL
)
SELECT t.model, t.periode, t.revenue AS total_sales,
       coalesce(m.revenue, 0) AS previous_month, coalesce(y.revenue, 0) AS previous_year,
       (sum(t.revenue) OVER (PARTITION BY t.model, year(t.month) ORDER BY t.month))::BIGINT
           AS year_to_date,
       t.revenue / nullif(sum(t.revenue) OVER (PARTITION BY t.month), 0) AS month_share,
       rank() OVER (PARTITION BY t.month ORDER BY t.revenue DESC)::INT AS month_rank
FROM totals t
LEFT JOIN totals m ON m.model = t.model AND m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.model = t.model AND y.month = t.month - INTERVAL 1 YEAR
