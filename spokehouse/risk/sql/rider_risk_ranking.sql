SELECT user_id, count(*) FILTER (severity = 'HIGH') AS high_findings,
    count(*) FILTER (severity = 'MED') AS med_findings, count(*) FILTER (severity = 'LOW') AS low_findings,
    count(DISTINCT rental_id) AS flagged_trips,
    rank() OVER (ORDER BY high_findings DESC, med_findings DESC, low_findings DESC) AS risk_rank
FROM anomaly_catalog
WHERE user_id IS NOT NULL
GROUP BY user_id
