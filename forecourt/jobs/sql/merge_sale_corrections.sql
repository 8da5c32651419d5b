SELECT upper(vin) AS vin, customer_id, model, invoice_date, price, created_at,
       count(*) OVER vehicle AS source_rows
FROM {{plans/priced_sales}}
WHERE vin IS NOT NULL
WINDOW vehicle AS (PARTITION BY upper(vin))
QUALIFY row_number() OVER (
    vehicle ORDER BY created_at DESC NULLS LAST, invoice_date DESC NULLS LAST,
    price DESC NULLS LAST, customer_id DESC NULLS LAST, model DESC NULLS LAST
) = 1
