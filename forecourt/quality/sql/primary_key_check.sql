WITH keyed AS (
    SELECT 'customers_raw' AS table_name, id::VARCHAR AS key, false AS stored, count(*) AS copies
    FROM customers_raw GROUP BY id, name, dob, created_at
    UNION ALL
    SELECT 'sales_raw', vin, false, count(*)
    FROM sales_raw GROUP BY vin, customer_id, model, invoice_date, price, created_at
    UNION ALL
    SELECT 'after_sales_raw', service_ticket, false, count(*)
    FROM after_sales_raw
    GROUP BY service_ticket, vin, customer_id, model, service_date, service_type, created_at
    UNION ALL
    SELECT 'address_drops', id::VARCHAR, id IN (SELECT id FROM customer_address), count(*)
    FROM address_drops GROUP BY id, customer_id, address, city, province, created_at
)
SELECT table_name, min(key) AS key_value, sum(copies)::BIGINT AS row_count,
       count(*) AS distinct_rows, bool_or(stored) AS already_stored
FROM keyed
WHERE key IS NOT NULL
GROUP BY table_name, strip_accents(upper(key))
HAVING row_count > 1 OR already_stored
