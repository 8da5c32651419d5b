SELECT strftime(service_date, '%Y') AS periode, min(vin) AS vin, customer_id,
       count(service_ticket)::INT AS count_service, max(service_date) AS last_service,
       ['LOW', 'MED', 'HIGH'][1 + (count_service >= 5)::INT + (count_service >= 11)::INT] AS priority
FROM after_sales_raw
WHERE vin IS NOT NULL AND service_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY periode, strip_accents(upper(vin)), customer_id
