WITH roles AS (SELECT role_name FROM role_grants WHERE role_name IS NOT NULL UNION SELECT 'ACCOUNTADMIN'),
seen AS (SELECT role_name, r.* FROM validate_rentals r JOIN rentals_visible_by_grant USING (rental_id)),
counts AS (
    SELECT role_name, count(*) FILTER (duration_sec < 60 OR speed_kmh > 60) AS anomalies, count(rental_id) AS total,
        count(DISTINCT user_id) FILTER (start_time >= '2025-12-02') AS active_count,
        (SELECT total_count FROM kpi_rider_engagement) AS total_count
    FROM roles LEFT JOIN seen USING (role_name)
    GROUP BY role_name
), kpis AS (
    SELECT 'kpi_anomaly_score' AS kpi, to_json(t) AS record
    FROM (SELECT role_name, anomalies, total, $percent(anomalies, total) AS anomaly_percentage FROM counts) t
    UNION ALL SELECT 'kpi_avg_revenue', to_json(t)
    FROM (SELECT role_name, channel, count(*) AS total_rentals, $mean(price) AS avg_revenue FROM seen GROUP BY ALL) t
    UNION ALL SELECT 'kpi_rider_engagement', to_json(t)
    FROM (
        SELECT role_name, active_count, total_count,
            $percent(active_count, total_count) AS active_rider_engagement_ratio
        FROM counts
    ) t
    UNION ALL SELECT 'kpi_fleet_health', to_json(t) FROM (FROM roles CROSS JOIN kpi_fleet_health) t
    UNION ALL SELECT 'kpi_revenue_by_channel', to_json(t)
    FROM (
        SELECT role_name, channel, count(*) AS total_rentals, $mean(price) AS avg_rental_revenue,
            $total(price) AS total_revenue
        FROM seen WHERE dq_status = 'VALID' GROUP BY ALL
    ) t
)
SELECT record ->> 'role_name' AS role_name, kpi, record ->> 'channel' AS channel, metric,
    (record ->> metric)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(record)) AS metric FROM kpis)
WHERE metric NOT IN ('role_name', 'channel')
