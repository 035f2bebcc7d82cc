WITH centred AS (
    SELECT rental_id, start_station_id, end_station_id, duration_sec,
        median(duration_sec) OVER (PARTITION BY start_station_id, end_station_id) AS median_sec
    FROM trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration_sec > 0
)
SELECT *, median(abs(duration_sec - median_sec)) OVER route AS mad_sec
FROM centred
WINDOW route AS (PARTITION BY start_station_id, end_station_id)
QUALIFY count(*) OVER route >= 10 AND mad_sec > 0 AND abs(duration_sec - median_sec) > 5 * mad_sec
