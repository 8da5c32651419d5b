SELECT s.vin, service_ticket, v.model, service_date, s.model AS sold_model, invoice_date,
       coalesce(strip_accents(upper(v.model)) <> strip_accents(upper(s.model)), false)
           AS other_model,
       coalesce(service_date < invoice_date, false) AS before_sale
FROM after_sales_raw v JOIN {{jobs/merge_sale_corrections}} s ON s.vin = upper(v.vin)
WHERE other_model OR before_sale
