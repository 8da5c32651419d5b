-- The waiting address rows with their text stripped, upper-cased and on one line.
SELECT id, customer_id,
       replace(upper(regexp_replace(COLUMNS(['address', 'city', 'province']),
                                    '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')),
               chr(10), ' '),
       created_at, file_date
FROM address_drops
