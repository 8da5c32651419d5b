-- The records of all CSV files as lists of fields, beside the lower-cased names of their header.
SELECT file_id, folder, file_name, record_id, record_text,
       string_split(lower(header_line), ',') AS names,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
             ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM landing_files JOIN landing_records USING (file_id)
WHERE ends_with(file_name, '.csv')
