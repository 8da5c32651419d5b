-- Every customer row with dob as a date. raw_dob is the text as delivered, and stripped is
-- that text without outer white space.
WITH texts AS (
    SELECT *, dob AS raw_dob,
           regexp_replace(dob, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS stripped
    FROM customers_raw
), layouts AS (
    SELECT *,
           CASE WHEN contains(stripped, '0000') THEN NULL
                WHEN regexp_full_match(stripped, '\d{4}-\d\d?-\d\d?') THEN 'ymd_dash'
                WHEN regexp_full_match(stripped, '\d{4}/\d\d?/\d\d?') THEN 'ymd_slash'
                WHEN regexp_full_match(stripped, '\d\d?/\d\d?/\d{4}') THEN 'dmy_slash' END AS layout
    FROM texts
)
SELECT * REPLACE (
    CASE layout WHEN 'ymd_dash' THEN try_strptime(stripped, '%Y-%m-%d')
                WHEN 'ymd_slash' THEN try_strptime(stripped, '%Y/%m/%d')
                WHEN 'dmy_slash' THEN try_strptime(stripped, '%d/%m/%Y') END::DATE AS dob)
FROM layouts
