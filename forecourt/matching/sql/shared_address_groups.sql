WITH RECURSIVE places AS (
    SELECT DISTINCT customer_id AS id, [address, city] AS place
    FROM customer_address WHERE address <> '' AND city <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM places a JOIN places b USING (place)
), reach(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM customer_address
    UNION
    SELECT customer_id, other FROM reach JOIN links ON id = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       count(DISTINCT place) AS group_places
FROM reach LEFT JOIN places ON id = reached
GROUP BY customer_id
