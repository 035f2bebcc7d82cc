SELECT *, $percent(active_count, total_count) AS active_rider_engagement_ratio
FROM (
    SELECT (SELECT count(DISTINCT user_id) FROM validate_rentals WHERE start_time >= '2025-12-02') AS active_count,
        (SELECT count(*) FROM validate_users WHERE dq_reason = 'OK') AS total_count
)
