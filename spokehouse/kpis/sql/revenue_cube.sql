WITH described AS (
    SELECT r.*, date_trunc('month', start_time)::DATE AS month_start, city_zone, bike_type
    FROM validate_rentals r
    JOIN validate_stations ON station_id = start_station_id
    JOIN validate_bikes USING (bike_id)
    WHERE r.dq_status = 'VALID'
)
SELECT grouping(month_start, channel, city_zone, bike_type)::INTEGER AS rolled_up,
    month_start, channel, city_zone, bike_type, count(*) AS total_rentals,
    count(*) FILTER (duration_sec < 60 OR speed_kmh > 60) AS anomalies,
    $total(price) AS total_revenue, $mean(price) AS avg_revenue
FROM described
GROUP BY CUBE (month_start, channel, city_zone, bike_type)
HAVING count(*) > 0
