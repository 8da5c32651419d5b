SELECT *, if(created_at >= '2026-01-01', 'since-close', 'before-close') AS load_id
FROM customer_address
QUALIFY count(*) FILTER (strlen(address) > 65535 OR length(city) > 255 OR length(province) > 255)
        OVER (PARTITION BY load_id) = 0
