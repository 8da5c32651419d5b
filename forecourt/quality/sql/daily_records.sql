-- The records of the daily address files, with the six columns bound by name and still text.
SELECT record_id, file_name, record_text, len(fields) = len(names) AS complete,
       fields[list_position(names, 'id')] AS id,
       fields[list_position(names, 'customer_id')] AS customer_id,
       fields[list_position(names, 'address')] AS address,
       fields[list_position(names, 'city')] AS city,
       fields[list_position(names, 'province')] AS province,
       fields[list_position(names, 'created_at')] AS created_at
FROM {{quality/split_records}}
WHERE folder = 'daily'
