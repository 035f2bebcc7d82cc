SELECT f[1] AS bike_id, f[2] AS bike_type, f[3] AS status, f[4] AS purchase_date, f[5] AS last_service_date,
    f[6] AS odometer_km, f[7] AS battery_level, f[8] AS firmware_version, COLUMNS('^_')
FROM csv_records
WHERE entity = 'bikes' AND reason IS NULL
