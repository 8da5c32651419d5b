-- The service mart's rows, without a stamp, from relations "visits", "customers" and "addresses".
WITH counts AS (
    SELECT strftime(service_date, '%Y') AS periode, strip_accents(upper(vin)) AS vehicle,
           customer_id, min(vin) AS vin, count(service_ticket)::INT AS tickets,
           max(service_date) AS last_service
    FROM visits
    WHERE vin IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT DISTINCT ON (id) id AS customer_id, name AS customer_name
    FROM customers WHERE name IS NOT NULL ORDER BY id, created_at DESC NULLS LAST, name DESC
), homes AS (
    SELECT DISTINCT ON (customer_id) customer_id, address FROM addresses ORDER BY customer_id, id DESC
)
SELECT periode, vin, customer_name, address, tickets AS count_service,
       ['LOW', 'MED', 'HIGH'][1 + (tickets >= 5)::INT + (tickets >= 11)::INT] AS priority
FROM counts JOIN named USING (customer_id) LEFT JOIN homes USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY periode, vehicle ORDER BY last_service DESC, customer_id DESC
) = 1
