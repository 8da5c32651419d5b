SELECT service_ticket, vin, customer_id, service_date, customer_name, address, city, province
FROM after_sales_raw
JOIN {{plans/customer_names}} USING (customer_id)
LEFT JOIN {{plans/latest_address}} USING (customer_id)
