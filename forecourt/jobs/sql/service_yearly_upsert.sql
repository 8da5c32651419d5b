WITH refreshes AS ({{jobs/service_at_close}} UNION ALL {{jobs/service_after_purge}})
SELECT * EXCLUDE (vehicle) REPLACE (arg_min(vin, last_updated) OVER same_key AS vin)
FROM refreshes
WINDOW same_key AS (PARTITION BY periode, vehicle)
QUALIFY last_updated = max(last_updated) OVER same_key
