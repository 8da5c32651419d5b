SELECT record_id, file_name,
       CASE WHEN NOT complete THEN 'field_count'
            WHEN id IS NOT NULL
                 AND try_cast(regexp_extract(id, '^[+-]?\d+$') AS BIGINT) IS NULL THEN 'id'
            WHEN customer_id IS NOT NULL
                 AND try_cast(regexp_extract(customer_id, '^[+-]?\d+$') AS BIGINT) IS NULL
                 THEN 'customer_id'
            WHEN starts_with(created_at, '0000') OR created_at IS NOT NULL
                 AND try_strptime(regexp_extract(created_at, '^\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d$'),
                                  '%Y-%m-%d %H:%M:%S') IS NULL THEN 'created_at'
       END AS reason,
       record_text
FROM {{quality/daily_records}}
WHERE reason IS NOT NULL
