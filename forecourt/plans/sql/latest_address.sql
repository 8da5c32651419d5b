SELECT customer_id, id, address, city, province, created_at,
       count(*) OVER customer AS address_rows,
       coalesce(max(created_at) OVER customer > created_at, false) AS newer_row_exists
FROM customer_address
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY id = max(id) OVER customer
