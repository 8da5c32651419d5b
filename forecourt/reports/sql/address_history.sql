WITH marked AS (
    SELECT *, max(created_at) OVER customer AS seen,
           lag([address, city, province]) OVER customer
               IS DISTINCT FROM [address, city, province] AS starts
    FROM customer_address
    WINDOW customer AS (PARTITION BY customer_id ORDER BY id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY id))::INT AS version_no
    FROM marked
), versions AS (
    SELECT customer_id, version_no, min(id) AS first_id, address, city, province,
           count(*) AS row_count, first(seen ORDER BY id) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER customer AS valid_to, lead(first_id) OVER customer IS NULL AS is_current
FROM versions
WINDOW customer AS (PARTITION BY customer_id ORDER BY version_no)
