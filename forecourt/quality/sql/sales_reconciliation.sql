WITH marked AS (
    SELECT *, price IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL AS counted,
           row_number() OVER (
               PARTITION BY vin, customer_id, model, invoice_date, raw_price, created_at
           ) > 1 AS repeated
    FROM {{plans/priced_sales}}
)
SELECT coalesce(periode, 'unknown') AS periode, count(*) AS source_rows,
       count(*) FILTER (NOT counted) AS excluded_rows, count(*) FILTER (counted) AS counted_rows,
       coalesce(sum(price) FILTER (NOT counted), 0)::BIGINT AS excluded_total,
       coalesce(sum(price) FILTER (counted), 0)::BIGINT AS mart_total,
       count(*) FILTER (counted AND repeated) AS repeated_rows,
       coalesce(sum(price) FILTER (counted AND repeated), 0)::BIGINT AS repeated_total
FROM marked
GROUP BY ALL
