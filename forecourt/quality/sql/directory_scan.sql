WITH files AS (
    SELECT folder, file_name, split_part(file_name, '.', 1) AS dataset,
           string_split(lower(header_line), ',') AS column_names,
           (SELECT count(*) FROM landing_records r WHERE r.file_id = f.file_id) AS record_count,
           CASE dataset
               WHEN 'customers_raw' THEN ['id', 'name', 'dob', 'created_at']
               WHEN 'sales_raw'
                   THEN ['vin', 'customer_id', 'model', 'invoice_date', 'price', 'created_at']
               WHEN 'after_sales_raw' THEN ['service_ticket', 'vin', 'customer_id', 'model',
                                            'service_date', 'service_type', 'created_at']
               ELSE ['id', 'customer_id', 'address', 'city', 'province', 'created_at']
           END AS declared
    FROM landing_files f WHERE ends_with(file_name, '.csv')
)
SELECT * EXCLUDE (declared),
       [name FOR name IN declared IF NOT list_contains(column_names, name)] AS missing_columns,
       [name FOR name IN column_names IF NOT list_contains(declared, name)] AS extra_columns,
       column_names = declared AS header_ok
FROM files
