SELECT periode, coalesce(o.vin, n.vin) AS vin,
       CASE WHEN o.vin IS NULL THEN 'insert' WHEN n.vin IS NULL THEN 'stale' ELSE 'update' END
           AS change_type,
       o.customer_name AS old_name, n.customer_name AS new_name,
       o.address AS old_address, n.address AS new_address,
       o.count_service AS old_count, n.count_service AS new_count
FROM {{jobs/service_at_close}} o FULL JOIN {{jobs/service_after_purge}} n USING (periode, vehicle)
WHERE (old_name, old_address, old_count) IS DISTINCT FROM (new_name, new_address, new_count)
