SELECT f[1] AS station_id, f[2] AS station_name, f[3] AS latitude, f[4] AS longitude, f[5] AS capacity,
    f[6] AS neighborhood, f[7] AS city_zone, f[8] AS install_date, f[9] AS status, COLUMNS('^_')
FROM csv_records
WHERE entity = 'stations' AND reason IS NULL
