SELECT vin, customer_id, model, invoice_date, price, created_at FROM {{plans/priced_sales}}
