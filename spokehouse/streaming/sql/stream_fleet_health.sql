SELECT bike_id, bike_type, status, last_service_date, odometer_km, battery_level, dq_status,
    (faults = '')::INTEGER AS is_healthy, report_count
FROM validate_bikes
JOIN (SELECT bike_id, count(*) AS report_count FROM raw_bikes GROUP BY ALL) USING (bike_id)
LEFT JOIN (SELECT bike_id, faults FROM bike_faults) USING (bike_id)
