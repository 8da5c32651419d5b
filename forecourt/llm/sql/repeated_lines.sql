WITH placed AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER w || chr(10) || lead(line, 2) OVER w AS content
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, coalesce(regexp_matches(content, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (w ROWS 2 PRECEDING) AS removed,
           bool_or(repeats) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
