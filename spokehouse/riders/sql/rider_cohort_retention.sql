WITH members AS (
    SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM validate_users
    WHERE dq_reason = 'OK'
)
SELECT *, $percent(active_riders, cohort_size) AS retention_pct
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, start_time::DATE)::INTEGER AS months_since, cohort_size,
        count(DISTINCT user_id) AS active_riders
    FROM members JOIN trips USING (user_id)
    WHERE start_time >= cohort_month
    GROUP BY ALL
)
