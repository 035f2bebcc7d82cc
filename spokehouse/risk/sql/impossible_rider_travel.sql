WITH hops AS (
    SELECT rental_id, user_id, lag(rental_id) OVER rides AS previous_rental_id,
        lag(station_id) OVER rides AS from_station_id, station_id AS to_station_id,
        date_diff('second', lag(start_time) OVER rides, start_time) AS gap_sec, lag(spot) OVER rides AS earlier, spot
    FROM trips JOIN station_positions ON station_id = start_station_id
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND $km(start_point, spot) <= 1
    WINDOW rides AS (PARTITION BY user_id ORDER BY start_time, rental_id)
)
SELECT * EXCLUDE (earlier, spot), $km(earlier, spot) AS apart_km
FROM hops
WHERE apart_km > 1 AND apart_km > gap_sec / 3600 * 120
