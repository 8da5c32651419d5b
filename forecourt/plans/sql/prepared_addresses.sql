-- The waiting address rows as they would be stored, and whether they break a column rule.
WITH cleaned AS {{plans/clean_text}}
SELECT *,
       coalesce(id IS NULL OR customer_id IS NULL OR length(city) > 255 OR length(province) > 255
                OR strlen(address) > 65535, false) AS invalid
FROM {{plans/standardized}}
