WITH months AS (
    SELECT make_date(2025, n, 1) AS month_start, last_day(month_start) + 1 AS day_after FROM range(1, 13) AS numbers(n)
), fleets AS (
    SELECT month_start, dq_reason, status != 'ACTIVE' AS idle, battery_level < 25 AS flat,
        day_after - last_service_date > 180 AS overdue, odometer_km > 8000 AS worn
    FROM bike_reports JOIN months ON $utc(_load_timestamp) < day_after
    QUALIFY row_number() OVER (
        PARTITION BY month_start, bike_id ORDER BY last_service_date DESC NULLS LAST, $arrival(DESC)
    ) = 1
)
SELECT month_start, count(*) FILTER (idle) AS status_faults, count(*) FILTER (flat) AS battery_faults,
    count(*) FILTER (overdue) AS service_faults, count(*) FILTER (worn) AS odometer_faults,
    count(*) FILTER ((idle OR flat OR overdue OR worn) IS NOT TRUE) AS healthy_bikes, count(*) AS total_bikes,
    $percent(healthy_bikes, total_bikes) AS fleet_health_index
FROM fleets
WHERE dq_reason = 'OK'
GROUP BY month_start
