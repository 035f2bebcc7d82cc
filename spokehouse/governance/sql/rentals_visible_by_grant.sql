SELECT DISTINCT role_name, rental_id, region, city_zone
FROM trips
LEFT JOIN validate_users USING (user_id)
LEFT JOIN validate_stations ON station_id = start_station_id
JOIN role_grants ON grant_value = CASE grant_kind WHEN 'region' THEN region WHEN 'city_zone' THEN city_zone END
WHERE role_name IS NOT NULL
