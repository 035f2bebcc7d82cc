-- The latest version of each rental, and whether each of its parents is valid.
SELECT *,
    (user_id IN (SELECT user_id FROM validate_users WHERE dq_reason = 'OK')) IS TRUE AS user_ok,
    (bike_id IN (SELECT bike_id FROM validate_bikes WHERE dq_reason = 'OK')) IS TRUE AS bike_ok,
    (start_station_id IN (SELECT station_id FROM validate_stations WHERE dq_reason = 'OK')) IS TRUE AS station_ok
FROM latest_rentals
