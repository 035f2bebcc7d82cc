-- The valid bikes with what makes each unhealthy; empty for a healthy one.
SELECT *, concat_ws(',',
    if(status != 'ACTIVE', 'STATUS', NULL),
    if(battery_level < 25, 'BATTERY', NULL),
    if(service_overdue_flag = 1, 'SERVICE', NULL),
    if(odometer_km > 8000, 'ODOMETER', NULL)
) AS faults
FROM validate_bikes
WHERE dq_reason = 'OK'
