SELECT coalesce(year, 'all') AS periode, coalesce(band, 'all') AS class,
       coalesce(item, 'all') AS model, count(*) AS sale_count, sum(price)::BIGINT AS total_sales,
       count(DISTINCT customer_id) AS buyers
FROM (
    SELECT periode[:4] AS year, class AS band, model AS item, price, customer_id
    FROM {{plans/counted_sales}}
)
GROUP BY CUBE (year, band, item)
HAVING count(*) > 0
