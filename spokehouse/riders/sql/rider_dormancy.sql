SELECT user_id, count(start_time) AS trip_count, max(start_time) AS last_start,
    (DATE '2026-01-01' - last_start::DATE)::INTEGER AS idle_days,
    CASE WHEN trip_count = 0 THEN 'NEVER' WHEN last_start >= '2025-12-02' THEN 'ACTIVE' ELSE 'DORMANT' END AS segment
FROM validate_users LEFT JOIN trips USING (user_id)
WHERE dq_reason = 'OK'
GROUP BY user_id
