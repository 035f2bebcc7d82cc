WITH fired AS (
    SELECT rental_id, rule_name FROM anomaly_catalog UNION SELECT rental_id, 'any_rule' FROM anomaly_catalog
), counted AS (
    SELECT rule_name, count(rental_id) AS fired_trips, count(*) FILTER (is_flagged) AS confirmed_trips,
        count(*) FILTER (NOT is_flagged) AS cleared_trips, (SELECT count(*) FROM trips WHERE is_flagged) AS marked
    FROM unnest([
        'repeated_short_trips', 'gps_mismatch', 'unrealistic_speed', 'zero_battery_starts', 'device_reuse',
        'outside_geofence', 'any_rule'
    ]) AS rules(rule_name)
    LEFT JOIN fired USING (rule_name)
    LEFT JOIN trips USING (rental_id)
    GROUP BY rule_name
)
SELECT * EXCLUDE (marked), $percent(confirmed_trips, confirmed_trips + cleared_trips) AS precision_pct,
    $percent(confirmed_trips, marked) AS recall_pct
FROM counted
