-- Every sale with an integer price, its class and its month. raw_price is the text as delivered.
WITH stripped AS (
    SELECT *, price AS raw_price, trim(replace(price, '.', ''), ' ') AS digits FROM sales_raw
), parsed AS (
    SELECT * EXCLUDE (digits) REPLACE (
        CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT) END
        AS price)
    FROM stripped
)
SELECT *, strftime(invoice_date, '%Y-%m') AS periode,
       CASE WHEN price > 400000000 THEN 'HIGH'
            WHEN price > 250000000 THEN 'MEDIUM'
            WHEN price IS NOT NULL THEN 'LOW' END AS class
FROM parsed
