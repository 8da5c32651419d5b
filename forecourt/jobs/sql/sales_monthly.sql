WITH sales AS {{plans/priced_sales}}
SELECT *, TIMESTAMP '2026-05-01' AS last_updated FROM {{plans/monthly_sales}}
