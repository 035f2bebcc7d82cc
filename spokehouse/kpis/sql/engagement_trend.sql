WITH calendar AS (SELECT DATE '2025-01-01' + n::INTEGER AS report_date FROM range(365) AS days(n))
SELECT *, $percent(active_count, total_count) AS engagement_ratio
FROM (
    SELECT report_date,
        (
            SELECT count(DISTINCT user_id) FROM validate_rentals
            WHERE start_time::DATE BETWEEN report_date - 29 AND report_date
        ) AS active_count,
        (
            SELECT count(*) FROM validate_users
            WHERE dq_reason = 'OK' AND (registration_date IS NULL OR registration_date <= report_date)
        ) AS total_count
    FROM calendar
)
