WITH yearly AS (
    SELECT strftime(service_date, '%Y') AS periode,
           coalesce(nullif(province, ''), 'UNKNOWN') AS province, customer_id,
           count(DISTINCT upper(service_ticket)) AS visits, count(DISTINCT upper(vin)) AS vehicles
    FROM after_sales_raw LEFT JOIN {{plans/latest_address}} USING (customer_id)
    WHERE customer_id IS NOT NULL AND service_ticket IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT periode, province,
       row_number() OVER (PARTITION BY periode, province ORDER BY visits DESC, customer_id)::INT
           AS place,
       customer_id, visits, vehicles
FROM yearly
QUALIFY place <= 10
