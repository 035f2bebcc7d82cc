WITH loads AS (
    SELECT *, min(run) OVER rental AS first_run, max(run) OVER rental AS last_run
    FROM rentals_by_run JOIN runs USING (run)
    WHERE run IN (2, 4)
    WINDOW rental AS (PARTITION BY rental_id)
)
SELECT *, false AS is_flagged
FROM (
    SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
        distance_km, price, channel, speed_kmh, ultra_short_trip_flag, unrealistic_speed_flag, dq_status, ingestion_ts
    FROM (
        SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, channel
        FROM loads WHERE run = first_run
    )
    JOIN (
        SELECT rental_id AS reloaded_id, duration_sec, distance_km, price, speed_kmh, ultra_short_trip_flag,
            unrealistic_speed_flag, dq_status, run_at AS ingestion_ts
        FROM loads WHERE run = last_run
    ) ON rental_id IS NOT DISTINCT FROM reloaded_id
)
