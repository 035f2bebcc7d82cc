SELECT rental_id, start_station_id, 1000 * $km(start_point, spot) AS offset_m
FROM trips JOIN station_positions ON station_id = start_station_id
WHERE offset_m > 200
