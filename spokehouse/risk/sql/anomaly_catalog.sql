SELECT rental_id, rule_name, severity, user_id, start_time
FROM (
    SELECT rental_id, 'repeated_short_trips' AS rule_name, 'HIGH' AS severity FROM repeated_short_trips
    UNION ALL SELECT rental_id, 'gps_mismatch', 'HIGH' FROM gps_mismatch
    UNION ALL SELECT rental_id, 'unrealistic_speed', 'MED' FROM trips WHERE speed_kmh > 60
    UNION ALL SELECT rental_id, 'zero_battery_starts', 'MED' FROM zero_battery_starts
    UNION ALL SELECT rental_id, 'device_reuse', 'MED' FROM device_reuse
    UNION ALL SELECT rental_id, 'outside_geofence', 'LOW' FROM outside_geofence
)
JOIN trips USING (rental_id)
