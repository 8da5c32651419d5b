SELECT * REPLACE (
    CASE WHEN periode IN (SELECT periode FROM {{plans/counted_sales}} WHERE created_at >= '2026-04-01')
         THEN last_updated ELSE TIMESTAMP '2026-04-01' END AS last_updated)
FROM {{jobs/sales_monthly}}
