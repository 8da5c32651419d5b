SELECT DISTINCT upper(s.vin) AS vin, invoice_date, upper(service_ticket) AS service_ticket,
       service_date, (service_date - invoice_date)::INT AS days_after_sale
FROM sales_raw s JOIN after_sales_raw v ON upper(s.vin) = upper(v.vin)
WHERE service_ticket IS NOT NULL AND upper(service_type) IN ('REPAIR', 'WARRANTY')
  AND service_date - invoice_date BETWEEN 0 AND 90
