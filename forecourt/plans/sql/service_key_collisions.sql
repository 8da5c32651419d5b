WITH counts AS (
    SELECT strftime(service_date, '%Y') AS periode, strip_accents(upper(vin)) AS vehicle,
           customer_id, min(vin) AS spelling, count(service_ticket)::INT AS count_service,
           max(service_date) AS last_service
    FROM after_sales_raw SEMI JOIN {{plans/customer_names}} USING (customer_id)
    WHERE vin IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT periode, min(spelling) OVER collision AS vin, customer_id, count_service, last_service,
       row_number() OVER (collision ORDER BY last_service DESC, customer_id DESC) = 1 AS kept
FROM counts
WINDOW collision AS (PARTITION BY periode, vehicle)
QUALIFY count(*) OVER collision > 1
