WITH profiles AS (
    SELECT 'customers_raw' AS table_name, *
    FROM (WITH profiled AS (SELECT * FROM customers_raw) FROM {{quality/table_profile}})
    UNION ALL
    SELECT 'sales_raw', *
    FROM (WITH profiled AS (SELECT * FROM sales_raw) FROM {{quality/table_profile}})
    UNION ALL
    SELECT 'after_sales_raw', *
    FROM (WITH profiled AS (SELECT * FROM after_sales_raw) FROM {{quality/table_profile}})
    UNION ALL
    SELECT 'customer_address', *
    FROM (WITH profiled AS (SELECT * FROM customer_address) FROM {{quality/table_profile}})
)
SELECT table_name, column_name, p.size AS row_count, p.size - p.filled AS null_count,
       p.different AS distinct_count,
       if(p.type = 'TIMESTAMP', p.least[:19], p.least) AS min_value,
       if(p.type = 'TIMESTAMP', p.greatest[:19], p.greatest) AS max_value,
       if(p.type = 'VARCHAR', p.longest, NULL)::INT AS max_length
FROM profiles
