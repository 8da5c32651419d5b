SELECT id,
       first(name ORDER BY name IS NULL, created_at DESC NULLS LAST, name DESC) AS name,
       first(dob ORDER BY dob IS NULL, created_at DESC NULLS LAST, dob DESC) AS dob,
       min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS source_rows
FROM {{plans/parsed_customers}}
WHERE id IS NOT NULL
GROUP BY id
