SELECT id, file_date,
       regexp_replace(regexp_replace(city, '^KOTA ', ''), ', KOTA$', '') AS city,
       regexp_replace(regexp_replace(province, '^PROV\. ', ''), ', PROV\.$', '') AS province
FROM {{plans/clean_text}}
