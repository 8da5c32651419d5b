WITH steps AS (
    SELECT customer_id, lag(province) OVER (PARTITION BY customer_id ORDER BY id) AS from_province,
           province AS to_province
    FROM customer_address WHERE province <> ''
), flows AS (
    SELECT from_province, to_province, count(*) AS moves, count(DISTINCT customer_id) AS customers
    FROM steps WHERE from_province <> to_province GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back ON back.from_province = f.to_province AND back.to_province = f.from_province
