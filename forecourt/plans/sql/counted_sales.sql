-- The sales that revenue reports count, with the model upper-cased.
SELECT * REPLACE (upper(model) AS model)
FROM {{plans/priced_sales}}
WHERE price IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
