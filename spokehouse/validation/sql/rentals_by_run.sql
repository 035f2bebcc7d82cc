-- The validated rentals as each run sees them.
WITH winners AS (
    SELECT * FROM rental_versions JOIN runs ON $utc(_load_timestamp) < horizon
    QUALIFY row_number() OVER (PARTITION BY run, rental_id ORDER BY $arrival(DESC)) = 1
)
SELECT run, rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
    distance_km, price, channel, start_gps, end_gps, _load_timestamp, speed_kmh, ultra_short_trip_flag,
    unrealistic_speed_flag, dq_status
FROM winners
SEMI JOIN (SELECT run, user_id FROM users_by_run WHERE dq_reason = 'OK') USING (run, user_id)
SEMI JOIN (SELECT run, bike_id FROM bikes_by_run WHERE dq_reason = 'OK') USING (run, bike_id)
SEMI JOIN (SELECT run, station_id AS start_station_id FROM stations_by_run WHERE dq_reason = 'OK')
    USING (run, start_station_id)
