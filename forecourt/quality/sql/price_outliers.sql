WITH measured AS (
    SELECT vin, model, invoice_date, price,
           quantile_disc(price, 0.5) OVER (PARTITION BY year(invoice_date), model) AS median_price
    FROM {{plans/counted_sales}}
)
SELECT *, if(price > median_price, 'high', 'low') AS side
FROM measured
WHERE median_price > 0 AND (price > 3 * median_price::HUGEINT OR 3 * price::HUGEINT < median_price)
