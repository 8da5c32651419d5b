WITH priced AS {{plans/priced_sales}},
earlier AS (
    WITH sales AS (SELECT * FROM priced WHERE coalesce(created_at < '2026-01-01', true))
    SELECT *, strip_accents(upper(model)) AS folded, TIMESTAMP '2026-01-01' AS last_updated
    FROM {{plans/monthly_sales}}
), later AS (
    WITH sales AS (
        SELECT * FROM priced p
        WHERE NOT EXISTS (
            SELECT 1 FROM sales_raw c WHERE upper(c.vin) = upper(p.vin) AND c.created_at > p.created_at)
    )
    SELECT *, strip_accents(upper(model)) AS folded, TIMESTAMP '2026-05-01' AS last_updated
    FROM {{plans/monthly_sales}}
)
SELECT periode, class, coalesce(earlier.model, later.model) AS model,
       coalesce(later.total_sales, earlier.total_sales) AS total_sales,
       coalesce(later.last_updated, earlier.last_updated) AS last_updated
FROM earlier FULL JOIN later USING (periode, class, folded)
