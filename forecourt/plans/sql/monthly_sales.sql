-- The sales mart's rows, without a stamp, from a relation "sales" that has integer prices.
SELECT strftime(invoice_date, '%Y-%m') AS periode,
       ['LOW', 'MEDIUM', 'HIGH'][1 + (price > 250000000)::INT + (price > 400000000)::INT] AS class,
       min(model) AS model, sum(price)::BIGINT AS total_sales
FROM sales
WHERE price IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2, strip_accents(upper(model))
