-- The stations whose coordinates lie on the globe.
SELECT station_id, struct_pack(lat := latitude, lon := longitude) AS spot, city_zone, dq_status
FROM validate_stations
WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
