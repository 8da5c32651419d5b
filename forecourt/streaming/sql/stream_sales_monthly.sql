SELECT periode, class, upper(model) AS model, count(*) AS sale_count, sum(price)::BIGINT AS total_sales
FROM (SELECT DISTINCT * FROM {{plans/priced_sales}})
WHERE price IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
