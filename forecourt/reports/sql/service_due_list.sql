WITH contacts(vin, customer_id, day) AS (
    SELECT upper(vin), customer_id, invoice_date FROM sales_raw
    UNION ALL SELECT upper(vin), customer_id, service_date FROM after_sales_raw
), latest AS (
    SELECT DISTINCT ON (vin) vin, customer_id, day AS last_contact,
           (DATE '2026-05-01' - day)::INT AS days_since
    FROM contacts
    WHERE vin IS NOT NULL AND customer_id IS NOT NULL AND day <= '2026-05-01'
    ORDER BY vin, day DESC, customer_id DESC
)
SELECT latest.*, customer_name, address, city
FROM latest
LEFT JOIN {{plans/customer_names}} USING (customer_id)
LEFT JOIN {{plans/latest_address}} USING (customer_id)
WHERE days_since >= 180
