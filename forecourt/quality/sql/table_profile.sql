-- One row per column of the relation "profiled", with its measures in the struct p.
SELECT column_name, p
FROM (
    SELECT {'size': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
            'least': min(COLUMNS(*))::VARCHAR, 'greatest': max(COLUMNS(*))::VARCHAR,
            'longest': max(length(COLUMNS(*)::VARCHAR)), 'type': typeof(min(COLUMNS(*)))}
    FROM profiled
) UNPIVOT (p FOR column_name IN (COLUMNS(*)))
