SELECT 'sales_raw' AS table_name,
       CASE WHEN count(*) = 0 THEN 'skipped'
            WHEN count(price) < count(raw_price) THEN 'failed' ELSE 'replaced' END AS status,
       count(*) AS row_count, count(*) - count(raw_price) AS null_values,
       if(status = 'replaced', 'bigint', 'string') AS column_type
FROM {{plans/priced_sales}}
UNION ALL
SELECT 'customers_raw', if(count(*) = 0, 'skipped', 'replaced'), count(*), count(*) - count(dob),
       if(count(*) = 0, 'string', 'date')
FROM {{plans/parsed_customers}}
