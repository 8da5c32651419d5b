WITH RECURSIVE ids AS (
    SELECT file_date, id, count(*) AS copies, count(*) FILTER (invalid) AS invalid,
           coalesce(id IN (SELECT id FROM customer_address), false) AS was_stored
    FROM {{plans/prepared_addresses}}
    GROUP BY file_date, id
), sightings AS (
    SELECT *, (SELECT coalesce(list(e.file_date), []) FROM ids e
               WHERE e.id = ids.id AND e.file_date < ids.file_date) AS earlier
    FROM ids
), files AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS turn,
           sum(copies)::BIGINT AS rows_read, sum(invalid)::BIGINT AS invalid_rows,
           count(id) FILTER (copies > 1) AS repeated_ids, bool_or(was_stored) AS any_stored,
           flatten(list(earlier)) AS rivals
    FROM sightings GROUP BY file_date
), walk(turn, loaded) AS (
    -- Takes the files in date order, carrying the list of those loaded so far.
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT files.turn,
           CASE WHEN invalid_rows + repeated_ids > 0 OR any_stored OR list_has_any(loaded, rivals)
                THEN loaded ELSE list_append(loaded, file_date) END
    FROM walk JOIN files ON files.turn = walk.turn + 1
), outcome AS (
    SELECT arg_max(loaded, turn) AS loaded FROM walk
), clashes AS (
    SELECT file_date, count(*) FILTER (was_stored OR list_has_any(loaded, earlier)) AS stored_ids,
           bool_or(list_contains(loaded, file_date)) AS loads
    FROM sightings, outcome GROUP BY file_date
)
SELECT file_date, rows_read, invalid_rows, repeated_ids, stored_ids,
       if(loads, 'loaded', 'rejected') AS status, if(loads, rows_read, 0) AS rows_loaded,
       ((SELECT count(*) FROM customer_address) + sum(rows_loaded) OVER (ORDER BY file_date))::BIGINT
           AS table_rows
FROM files JOIN clashes USING (file_date)
