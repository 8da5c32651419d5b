WITH cells AS (
    SELECT * FROM {{plans/clean_text}} UNPIVOT (cleaned_value FOR column_name IN (city, province))
), tested AS (
    SELECT *,
           EXISTS (SELECT 1 FROM region_keywords WHERE list_name = column_name || '_prefix'
                   AND keyword <> '' AND contains(cleaned_value, keyword)) AS has_base,
           EXISTS (SELECT 1 FROM region_keywords WHERE list_name = column_name
                   AND keyword <> '' AND contains(cleaned_value, keyword)) AS has_direction
    FROM cells WHERE cleaned_value <> ''
)
SELECT column_name, cleaned_value,
       CASE WHEN has_base THEN 'direction' WHEN has_direction THEN 'base' ELSE 'both' END AS lacks,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers, min(file_date) AS first_seen
FROM tested
WHERE NOT (has_base AND has_direction)
GROUP BY ALL
