SELECT CASE WHEN raw_dob IS NULL THEN 'missing'
            WHEN upper(stripped) IN ('', 'NULL', 'KOSONG', 'NONE') THEN 'null_token'
            WHEN regexp_matches(upper(stripped), 'NULL|KOSONG') THEN 'contains_token'
            WHEN dob IS NULL THEN 'unparsed'
            ELSE layout END AS dob_form,
       count(*) AS row_count, count(*) FILTER (stripped <> raw_dob) AS padded_rows,
       min(dob) AS earliest, max(dob) AS latest
FROM {{plans/parsed_customers}}
GROUP BY ALL
