WITH nearest AS (
    SELECT rental_id, station_id AS nearest_station_id, 1000 * $km(start_point, spot) AS distance_m
    FROM trips JOIN station_positions ON spot.lat BETWEEN start_point.lat - 0.01 AND start_point.lat + 0.01
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY distance_m, station_id) = 1
)
SELECT rental_id, start_station_id, nearest_station_id, distance_m,
    coalesce(nearest_station_id = start_station_id, false) AS matches_recorded
FROM trips LEFT JOIN nearest USING (rental_id)
WHERE start_point IS NOT NULL
