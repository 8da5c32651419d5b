WITH counts AS (
    SELECT strftime(service_date, '%Y') AS periode, upper(vin) AS vin, customer_id,
           count(DISTINCT upper(service_ticket)) AS tickets
    FROM after_sales_raw
    WHERE vin IS NOT NULL AND customer_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT periode, vin, customer_id, priority, threshold
FROM counts JOIN (VALUES ('MED', 5), ('HIGH', 11)) AS levels(priority, threshold)
  ON tickets >= threshold
