SELECT rental_id, user_id, start_time, duration_sec,
    count(*) OVER (PARTITION BY user_id ORDER BY start_time RANGE INTERVAL 24 HOURS PRECEDING) AS short_trips_24h
FROM trips
WHERE duration_sec < 120 AND user_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY short_trips_24h >= 2
