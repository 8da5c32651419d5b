WITH volumes AS (
    SELECT file_date AS day, count(*) AS size FROM address_drops GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS file_date FROM volumes
), measured AS (
    SELECT file_date, coalesce(size, 0) AS row_count, size IS NULL AS is_missing,
           (SELECT file_date - max(day) FROM volumes WHERE day <= file_date)::INT AS days_since_file,
           (SELECT avg(size) FROM volumes WHERE file_date - day BETWEEN 1 AND 7) AS usual_rows
    FROM days LEFT JOIN volumes ON day = file_date
)
SELECT *, row_count / usual_rows AS volume_ratio FROM measured
