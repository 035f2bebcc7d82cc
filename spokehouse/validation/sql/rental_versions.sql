-- Every raw rental row, typed and labelled.
WITH typed AS (
    SELECT * REPLACE (
        $time(start_time) AS start_time, $time(end_time) AS end_time, $whole(duration_sec) AS duration_sec,
        $number(distance_km) AS distance_km, $number(price) AS price, $boolean(is_flagged) AS is_flagged
    ), $point(start_gps) AS start_point, $point(end_gps) AS end_point
    FROM raw_rentals
)
SELECT *, if(duration_sec > 0, distance_km / (duration_sec / 3600::DOUBLE), NULL) AS speed_kmh,
    if(duration_sec < 60, 1, 0) AS ultra_short_trip_flag,
    if(speed_kmh > 60, 1, 0) AS unrealistic_speed_flag,
    if(end_time < start_time OR least(duration_sec, distance_km) < 0, 'INVALID', 'VALID') AS dq_status
FROM typed
