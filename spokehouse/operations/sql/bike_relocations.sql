SELECT rental_id, bike_id, lag(rental_id) OVER rides AS previous_rental_id,
    lag(end_station_id) OVER rides AS from_station_id, start_station_id AS to_station_id,
    date_diff('second', lag(end_time) OVER rides, start_time) AS idle_sec
FROM trips
WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
WINDOW rides AS (PARTITION BY bike_id ORDER BY start_time, rental_id)
QUALIFY from_station_id != to_station_id
