-- How many rows of the yearly service mart describe each customer.
SELECT customer_id, count(*) AS mart_rows
FROM (
    SELECT first(customer_id ORDER BY service_date DESC, customer_id DESC) AS customer_id
    FROM after_sales_raw
    WHERE vin IS NOT NULL AND service_date IS NOT NULL
      AND customer_id IN (SELECT id FROM customers_raw WHERE name IS NOT NULL)
    GROUP BY year(service_date), strip_accents(upper(vin))
)
GROUP BY customer_id
