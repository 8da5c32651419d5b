WITH stripped AS (
    SELECT id, file_date, city AS raw_city, province,
           replace(upper(regexp_replace(city, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')),
                   chr(10), ' ') AS city
    FROM address_drops
), cleaned AS (
    SELECT stripped.* REPLACE (coalesce(full_name, city) AS city), full_name IS NOT NULL AS expanded
    FROM stripped LEFT JOIN city_abbreviations ON abbreviation = city
)
SELECT id, file_date, raw_city, city, expanded FROM {{plans/standardized}}
