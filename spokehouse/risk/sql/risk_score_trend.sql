WITH graded AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, CASE
        WHEN rental_id IN (SELECT rental_id FROM anomaly_catalog WHERE severity = 'HIGH') THEN 'HIGH'
        WHEN rental_id IN (SELECT rental_id FROM anomaly_catalog WHERE severity = 'MED') THEN 'MED'
        WHEN rental_id IN (SELECT rental_id FROM anomaly_catalog) THEN 'LOW'
    END AS risk
    FROM trips
)
SELECT month_start, count(*) AS trip_count, count(*) FILTER (risk = 'HIGH') AS high_risk_trips,
    count(*) FILTER (risk = 'MED') AS med_risk_trips, count(*) FILTER (risk = 'LOW') AS low_risk_trips,
    $percent(high_risk_trips, trip_count) AS high_risk_pct
FROM graded
GROUP BY month_start
