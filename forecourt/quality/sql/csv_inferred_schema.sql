WITH headers AS (
    SELECT file_id, folder, file_name, string_split(lower(header_line), ',') AS names
    FROM landing_files WHERE ends_with(file_name, '.csv')
), positions AS (
    SELECT file_id, folder, file_name, generate_subscripts(names, 1)::INT AS column_pos,
           unnest(names) AS column_name
    FROM headers
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_pos, unnest(fields) AS value, record_id
    FROM {{quality/split_records}} WHERE len(fields) = len(names)
)
SELECT folder, file_name, column_pos, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)) = count(value)
                 THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count, count(record_id) - count(value) AS null_count
FROM positions LEFT JOIN cells USING (file_id, column_pos)
GROUP BY folder, file_name, column_pos, column_name
