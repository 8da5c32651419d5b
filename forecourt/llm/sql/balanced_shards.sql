WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
