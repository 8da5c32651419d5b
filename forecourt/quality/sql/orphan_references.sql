SELECT table_name, 'customer_id' AS column_name, customer_id::VARCHAR AS missing_key,
       count(*) AS row_count
FROM (
    SELECT 'sales_raw' AS table_name, customer_id FROM sales_raw
    UNION ALL SELECT 'after_sales_raw', customer_id FROM after_sales_raw
    UNION ALL SELECT 'customer_address', customer_id FROM customer_address
    UNION ALL SELECT 'address_drops', customer_id FROM address_drops
) ANTI JOIN customers_raw ON id = customer_id
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id
UNION ALL
SELECT 'after_sales_raw', 'vin', upper(v.vin), count(*)
FROM after_sales_raw v ANTI JOIN sales_raw s ON upper(s.vin) = upper(v.vin)
WHERE v.vin IS NOT NULL
GROUP BY upper(v.vin)
