SELECT rental_id, start_station_id, end_station_id,
    $km(start_point, a.spot) AS start_offset_km, $km(end_point, b.spot) AS end_offset_km
FROM trips
LEFT JOIN station_positions a ON a.station_id = start_station_id
LEFT JOIN station_positions b ON b.station_id = end_station_id
WHERE start_offset_km > 1 OR end_offset_km > 1
