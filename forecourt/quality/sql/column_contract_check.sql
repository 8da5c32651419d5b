WITH sizes(table_name, rows_checked, required, limited) AS (
    SELECT 'customers_raw', count(*), ['id', 'name', 'created_at'], ['name'] FROM customers_raw
    UNION ALL
    SELECT 'sales_raw', count(*),
           ['vin', 'customer_id', 'model', 'invoice_date', 'price', 'created_at'], ['vin', 'model']
    FROM sales_raw
    UNION ALL
    SELECT 'after_sales_raw', count(*),
           ['service_ticket', 'vin', 'customer_id', 'model', 'service_date', 'service_type',
            'created_at'],
           ['service_ticket', 'vin', 'model', 'service_type']
    FROM after_sales_raw
    UNION ALL
    SELECT 'address_drops', count(*), ['id', 'customer_id'], ['address', 'city', 'province']
    FROM address_drops
), cells AS (
    -- One row per non-null value.
    SELECT * FROM (
        SELECT 'customers_raw' AS table_name, COLUMNS(*)::VARCHAR FROM customers_raw
        UNION ALL BY NAME SELECT 'sales_raw' AS table_name, COLUMNS(*)::VARCHAR FROM sales_raw
        UNION ALL BY NAME
        SELECT 'after_sales_raw' AS table_name, COLUMNS(*)::VARCHAR FROM after_sales_raw
        UNION ALL BY NAME
        SELECT 'address_drops' AS table_name, COLUMNS(*)::VARCHAR FROM address_drops
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), counts AS (
    SELECT table_name, column_name, count(*) AS filled,
           count(*) FILTER (CASE WHEN column_name = 'address' THEN strlen(value) > 65535
                                 WHEN column_name = 'model' THEN length(value) > 100
                                 WHEN column_name IN ('vin', 'service_ticket') THEN length(value) > 20
                                 WHEN column_name = 'service_type' THEN length(value) > 10
                                 ELSE length(value) > 255 END) AS too_long
    FROM cells GROUP BY ALL
), rules AS (
    SELECT table_name, unnest(required) AS column_name, 'not_null' AS rule, rows_checked FROM sizes
    UNION ALL
    SELECT table_name, unnest(limited), 'max_length', rows_checked FROM sizes
)
SELECT table_name, column_name, rule,
       if(rule = 'not_null', rows_checked - coalesce(filled, 0), coalesce(too_long, 0)) AS violations,
       rows_checked
FROM rules LEFT JOIN counts USING (table_name, column_name)
UNION ALL
SELECT 'sales_raw', 'price', 'type', count(raw_price) - count(price), count(*)
FROM {{plans/priced_sales}}
