SELECT bike_id, bike_type, status, round(battery_level)::BIGINT AS battery_level, status = 'ACTIVE' AS is_active
FROM validate_bikes
WHERE bike_id IS NOT NULL
