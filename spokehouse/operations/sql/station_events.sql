-- Each departure as -1 and each arrival as 1.
SELECT * FROM (
    SELECT start_station_id AS station_id, start_time AS moment, -1 AS step FROM trips
    UNION ALL SELECT end_station_id, end_time, 1 FROM trips
)
WHERE station_id IS NOT NULL AND moment IS NOT NULL
