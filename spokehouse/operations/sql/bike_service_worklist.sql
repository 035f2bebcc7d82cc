WITH rides AS (
    SELECT *, start_time::DATE > coalesce(last_service_date, DATE '-infinity') AS counts
    FROM bike_faults LEFT JOIN (SELECT * FROM trips WHERE start_time IS NOT NULL) USING (bike_id)
    WHERE faults != ''
)
SELECT bike_id, faults, count(*) FILTER (counts) AS trips_since_service,
    sum(if(counts AND distance_km > 0, distance_km, 0)::VARCHAR::DECIMAL(28, 9))::DOUBLE AS km_since_service,
    last(end_station_id ORDER BY start_time, rental_id) AS last_station_id
FROM rides
GROUP BY ALL
