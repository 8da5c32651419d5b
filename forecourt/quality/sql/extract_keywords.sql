WITH patterns AS (
    -- A list without keywords gets a pattern that nothing matches.
    SELECT list_name, coalesce(string_agg(regexp_escape(nullif(keyword, '')), '|' ORDER BY list_pos),
                               '[^\s\S]') AS pattern
    FROM unnest(['city', 'city_prefix', 'province', 'province_prefix']) AS lists(list_name)
    LEFT JOIN region_keywords USING (list_name)
    GROUP BY list_name
), matched AS (
    SELECT id, file_date,
           regexp_extract_all(city, p['city_prefix']) AS city_bases,
           regexp_extract_all(city, p['city']) AS city_directions,
           regexp_extract_all(province, p['province_prefix']) AS province_bases,
           regexp_extract_all(province, p['province']) AS province_directions
    FROM {{plans/clean_text}}, (SELECT map(list(list_name), list(pattern)) AS p FROM patterns)
)
SELECT *, coalesce(greatest(list_unique(city_bases), list_unique(city_directions),
                            list_unique(province_bases), list_unique(province_directions)) > 1,
                   false) AS ambiguous
FROM matched
