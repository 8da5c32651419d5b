SELECT id, customer_id, city, province, file_date FROM {{plans/prepared_addresses}}
