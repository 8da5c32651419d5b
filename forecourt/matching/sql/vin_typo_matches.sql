WITH sold AS (
    SELECT upper(vin) AS vin, list(customer_id) AS buyers FROM sales_raw WHERE vin IS NOT NULL GROUP BY 1
), unsold AS (
    SELECT upper(vin) AS vin, count(*) AS visit_rows, list(customer_id) AS bringers
    FROM after_sales_raw WHERE vin IS NOT NULL AND upper(vin) NOT IN (SELECT vin FROM sold) GROUP BY 1
), sold_cuts AS (
    SELECT *, unnest(generate_series(1, length(vin))) AS cut FROM sold
), unsold_cuts AS (
    SELECT *, unnest(generate_series(1, length(vin))) AS cut FROM unsold
)
SELECT u.vin AS visit_vin, s.vin AS sold_vin, visit_rows,
       list_has_any(buyers, bringers) AS same_customer
FROM unsold_cuts u
JOIN sold_cuts s ON left(u.vin, u.cut - 1) = left(s.vin, s.cut - 1)
                AND substr(u.vin, u.cut + 1) = substr(s.vin, s.cut + 1)
