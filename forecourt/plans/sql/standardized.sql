-- The relation "cleaned" with city and province rewritten as base name plus direction.
WITH texts AS (
    SELECT city AS text FROM cleaned UNION SELECT province FROM cleaned
), leftmost AS (
    SELECT text, list_name, first(keyword ORDER BY strpos(text, keyword), list_pos) AS keyword
    FROM texts JOIN region_keywords ON keyword <> '' AND contains(text, keyword)
    GROUP BY ALL
), rewrites AS (
    SELECT base.text, direction.list_name AS field, base.keyword || ' ' || direction.keyword AS name
    FROM leftmost base
    JOIN leftmost direction
      ON base.text = direction.text AND base.list_name = direction.list_name || '_prefix'
)
SELECT cleaned.* REPLACE (coalesce(c.name, city) AS city, coalesce(p.name, province) AS province)
FROM cleaned
LEFT JOIN rewrites c ON c.field = 'city' AND c.text = city
LEFT JOIN rewrites p ON p.field = 'province' AND p.text = province
