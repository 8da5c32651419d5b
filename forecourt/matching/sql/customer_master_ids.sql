WITH RECURSIVE people AS (
    SELECT id, nullif(trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' '), '') AS name,
           nullif(dob, DATE '1900-01-01') AS dob
    FROM {{plans/parsed_customers}} WHERE id IS NOT NULL
), details AS (
    SELECT id, [dob::VARCHAR] AS detail FROM people WHERE dob IS NOT NULL
    UNION
    SELECT customer_id, [address, city] FROM customer_address WHERE address <> '' AND city <> ''
), evidence AS (
    SELECT DISTINCT id, name, detail FROM people JOIN details USING (id)
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM evidence a JOIN evidence b USING (name, detail)
), reach(customer_id, reached) AS (
    SELECT DISTINCT id, id FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON id = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS group_size FROM reach GROUP BY customer_id
