SELECT station_id, station_name, city_zone, capacity, status = 'ACTIVE' AS is_active
FROM validate_stations
WHERE station_id IS NOT NULL
