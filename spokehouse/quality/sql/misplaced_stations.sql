WITH fixes AS (
    SELECT start_station_id AS station_id, start_point AS fix FROM trips
    UNION ALL SELECT end_station_id, end_point FROM trips
), centres AS (
    SELECT station_id, count(*) AS fix_count, struct_pack(
        lat := median(floor(fix.lat * 10000 + 0.5)) / 10000, lon := median(floor(fix.lon * 10000 + 0.5)) / 10000
    ) AS centre
    FROM fixes
    WHERE fix IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, latitude, longitude, fix_count, centre.lat AS observed_latitude, centre.lon AS observed_longitude,
    1000 * $km(spot, centre) AS offset_m
FROM validate_stations JOIN centres USING (station_id) LEFT JOIN station_positions USING (station_id)
WHERE fix_count >= 10 AND (offset_m <= 200) IS NOT TRUE
