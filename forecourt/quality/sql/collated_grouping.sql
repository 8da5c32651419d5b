WITH spellings AS (
    SELECT model AS spelling, count(*) FILTER (sold) AS sale_rows,
           count(*) FILTER (NOT sold) AS visit_rows
    FROM (SELECT model, true AS sold FROM sales_raw UNION ALL SELECT model, false FROM after_sales_raw)
    WHERE model IS NOT NULL
    GROUP BY model
)
SELECT spelling, min(spelling) OVER alike AS model, sale_rows, visit_rows,
       count(*) OVER alike AS group_spellings,
       (sum(sale_rows + visit_rows) OVER alike)::BIGINT AS group_rows
FROM spellings
WINDOW alike AS (PARTITION BY strip_accents(upper(spelling)))
