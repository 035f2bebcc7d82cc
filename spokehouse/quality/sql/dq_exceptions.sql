SELECT * FROM (
    SELECT 'stations' AS entity, station_id AS record_key, dq_reason AS reason FROM validate_stations
    UNION ALL SELECT 'bikes', bike_id, dq_reason FROM validate_bikes
    UNION ALL SELECT 'users', user_id, dq_reason FROM validate_users
    UNION ALL
    SELECT 'rentals', rental_id, unnest([
        if(user_ok, 'OK', 'NO_VALID_USER'),
        if(bike_ok, 'OK', 'NO_VALID_BIKE'),
        if(station_ok, 'OK', 'NO_VALID_START_STATION'),
        if(end_station_id IN (SELECT station_id FROM validate_stations), 'OK', 'UNKNOWN_END_STATION'),
        if(end_time < start_time, 'END_BEFORE_START', 'OK'),
        if(duration_sec < 0, 'NEGATIVE_DURATION', 'OK'),
        if(distance_km < 0, 'NEGATIVE_DISTANCE', 'OK')
    ])
    FROM checked_rentals
)
WHERE reason != 'OK'
