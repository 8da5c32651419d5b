WITH stripped AS (
    SELECT id, customer_id, city AS old_city, province AS old_province,
           replace(upper(regexp_replace(COLUMNS(['city', 'province']),
                                        '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')),
                   chr(10), ' ')
    FROM customer_address
), cleaned AS (
    SELECT stripped.* REPLACE (coalesce(full_name, city) AS city)
    FROM stripped LEFT JOIN city_abbreviations ON abbreviation = city
)
SELECT id, customer_id, old_city, city AS new_city, old_province, province AS new_province
FROM {{plans/standardized}}
WHERE city IS DISTINCT FROM old_city OR province IS DISTINCT FROM old_province
