SELECT file_date,
       row_number() OVER (
           PARTITION BY file_date ORDER BY id, customer_id, created_at, address, city, province
       )::INT AS row_no,
       id, customer_id, address, city, province, created_at
FROM {{plans/prepared_addresses}}
QUALIFY row_no <= 3
