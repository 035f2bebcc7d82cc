WITH reported AS (
    SELECT rental_id, user_id, start_time,
        if(start_time <= lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) + INTERVAL 24 HOURS, 0, 1)
            AS opens
    FROM rental_versions
    WHERE duration_sec < 120 AND rental_id IS NOT NULL AND user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT user_id, min(start_time) AS first_start, max(start_time) AS last_start, count(DISTINCT rental_id) AS trip_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start_time) AS burst FROM reported)
GROUP BY user_id, burst
HAVING trip_count >= 2
