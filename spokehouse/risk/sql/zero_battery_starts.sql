SELECT rental_id, bike_id, user_id, start_time
FROM trips JOIN validate_bikes USING (bike_id)
WHERE bike_type = 'EBIKE' AND battery_level = 0
