SELECT periode, coalesce(nullif(province, ''), 'UNKNOWN') AS province, count(*) AS sale_count,
       count(DISTINCT customer_id) AS buyers, sum(price)::BIGINT AS total_sales,
       sum(if(class = 'LOW', price, 0))::BIGINT AS low_sales,
       sum(if(class = 'MEDIUM', price, 0))::BIGINT AS medium_sales,
       sum(if(class = 'HIGH', price, 0))::BIGINT AS high_sales
FROM {{plans/priced_sales}} LEFT JOIN {{plans/latest_address}} USING (customer_id)
WHERE price IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
