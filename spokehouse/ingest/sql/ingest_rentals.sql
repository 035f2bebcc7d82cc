SELECT f[1] AS rental_id, f[2] AS user_id, f[3] AS bike_id, f[4] AS start_station_id, f[5] AS end_station_id,
    f[6] AS start_time, f[7] AS end_time, f[8] AS duration_sec, f[9] AS distance_km, f[10] AS price,
    f[11] AS plan_type, f[12] AS channel, f[13] AS device_info, f[14] AS start_gps, f[15] AS end_gps,
    f[16] AS is_flagged, COLUMNS('^_')
FROM csv_records
WHERE entity = 'rentals' AND reason IS NULL
