SELECT *, $percent(anomalies, total) AS anomaly_percentage
FROM (
    SELECT date_trunc('month', start_time)::DATE AS month_start,
        count(*) FILTER (duration_sec < 60 OR speed_kmh > 60) AS anomalies, count(*) AS total
    FROM validate_rentals
    GROUP BY ALL
)
