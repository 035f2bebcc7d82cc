-- The validated bikes as each run sees them.
SELECT * EXCLUDE (_metadata_filename, _metadata_file_row_number, _load_timestamp, run_at, horizon),
    if(bike_type = 'EBIKE' AND battery_level < 15, 1, 0) AS low_battery_flag,
    if(odometer_km > 50000, 1, 0) AS high_usage_flag,
    if(DATE '2026-01-01' - last_service_date > 180, 1, 0) AS service_overdue_flag,
    if(trim(firmware_version, ' ') != '', 0, 1) AS firmware_issue_flag
FROM bike_reports JOIN runs ON $utc(_load_timestamp) < horizon
QUALIFY row_number() OVER (PARTITION BY run, bike_id ORDER BY last_service_date DESC NULLS LAST, $arrival(DESC)) = 1
