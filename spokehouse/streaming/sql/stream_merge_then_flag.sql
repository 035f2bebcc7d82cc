WITH changes AS (
    SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
        distance_km, price, channel, speed_kmh, ultra_short_trip_flag, unrealistic_speed_flag, dq_status,
        $utc(_load_timestamp) AS ingestion_ts, row_number() OVER (PARTITION BY rental_id ORDER BY $arrival(ASC)) AS turn
    FROM rental_versions
    WHERE rental_id IS NOT NULL
        AND user_id IN (SELECT user_id FROM validate_users WHERE dq_reason = 'OK')
        AND bike_id IN (SELECT bike_id FROM validate_bikes WHERE dq_reason = 'OK')
        AND start_station_id IN (SELECT station_id FROM validate_stations WHERE dq_reason = 'OK')
)
SELECT i.* EXCLUDE (turn) REPLACE (c.price AS price, c.duration_sec AS duration_sec),
    bool_or((c.duration_sec < 60 OR i.speed_kmh > 80 OR (i.distance_km = 0 AND c.duration_sec > 300)) IS TRUE)
        OVER (PARTITION BY i.rental_id) AS is_flagged
FROM changes i JOIN changes c ON i.rental_id = c.rental_id AND i.turn = 1
QUALIFY c.turn = max(c.turn) OVER (PARTITION BY i.rental_id)
