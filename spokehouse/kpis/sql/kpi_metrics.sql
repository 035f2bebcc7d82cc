-- The five KPIs as one long table.
WITH kpis AS (
    SELECT 'kpi_anomaly_score' AS kpi, to_json(t) AS record FROM kpi_anomaly_score t
    UNION ALL SELECT 'kpi_avg_revenue', to_json(t) FROM kpi_avg_revenue t
    UNION ALL SELECT 'kpi_rider_engagement', to_json(t) FROM kpi_rider_engagement t
    UNION ALL SELECT 'kpi_fleet_health', to_json(t) FROM kpi_fleet_health t
    UNION ALL SELECT 'kpi_revenue_by_channel', to_json(t) FROM kpi_revenue_by_channel t
)
SELECT kpi, record ->> 'channel' AS channel, metric, (record ->> metric)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(record)) AS metric FROM kpis)
WHERE metric != 'channel'
