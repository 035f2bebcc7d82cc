WITH bad_days AS (SELECT unnest(range(TIMESTAMP '2025-10-01', TIMESTAMP '2025-10-08', INTERVAL 1 DAY))::DATE),
stations AS (FROM raw_stations WHERE $utc(_load_timestamp)::DATE NOT IN (FROM bad_days)),
bikes AS (FROM raw_bikes WHERE $utc(_load_timestamp)::DATE NOT IN (FROM bad_days)),
riders AS (FROM raw_users WHERE $utc(_load_timestamp)::DATE NOT IN (FROM bad_days)),
rentals AS (FROM raw_rentals WHERE $utc(_load_timestamp)::DATE NOT IN (FROM bad_days)),
repaired AS (
    WITH raw_stations AS (FROM stations), raw_bikes AS (FROM bikes), raw_users AS (FROM riders),
        raw_rentals AS (FROM rentals)
    SELECT * FROM ($statement(apply_anomaly_rules))
), fresh AS (FROM repaired EXCEPT FROM apply_anomaly_rules)
SELECT rental_id,
    if(EXISTS (FROM apply_anomaly_rules a WHERE a.rental_id IS NOT DISTINCT FROM f.rental_id), 'RESTORED', 'ADMITTED')
        AS repair,
    * EXCLUDE (rental_id)
FROM fresh f
UNION ALL
SELECT rental_id, 'REMOVED', * EXCLUDE (rental_id)
FROM apply_anomaly_rules a ANTI JOIN repaired r ON a.rental_id IS NOT DISTINCT FROM r.rental_id
