SELECT id, name, dob, created_at FROM {{plans/parsed_customers}}
