WITH records AS (
    SELECT 'users' AS entity, user_id AS record_key, run, to_json(t) AS record FROM users_by_run t
    UNION ALL SELECT 'bikes', bike_id, run, to_json(t) FROM bikes_by_run t
    UNION ALL SELECT 'stations', station_id, run, to_json(t) FROM stations_by_run t
), compared AS (
    SELECT l.entity, l.record_key, e.record IS NULL AS is_new,
        [c FOR c IN json_keys(l.record) IF c != 'run' AND (l.record ->> c) IS DISTINCT FROM (e.record ->> c)] AS changed
    FROM records l
    LEFT JOIN records e ON e.run = 3 AND e.entity = l.entity AND e.record_key IS NOT DISTINCT FROM l.record_key
    WHERE l.run = 4
)
SELECT entity, record_key, if(is_new, 'INSERT', 'UPDATE') AS change_type,
    if(is_new, NULL, array_to_string(list_sort(changed), ',')) AS changed_columns
FROM compared
WHERE is_new OR len(changed) > 0
