WITH openings AS (
    SELECT user_id, email, city, run_at::DATE AS start_date
    FROM users_by_run JOIN runs USING (run)
    WHERE user_id IS NOT NULL
    QUALIFY lag([email, city]) OVER (PARTITION BY user_id ORDER BY run) IS DISTINCT FROM [email, city]
)
SELECT *, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS end_date, end_date IS NULL AS is_current
FROM openings
