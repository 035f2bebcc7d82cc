SELECT *, $percent(anomalies, total) AS anomaly_percentage
FROM (
    SELECT count(*) FILTER (duration_sec < 60 OR speed_kmh > 60) AS anomalies, count(*) AS total FROM validate_rentals
)
