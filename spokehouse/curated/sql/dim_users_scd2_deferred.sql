-- A version could open in any run, and would close in the first later run that contradicts it.
WITH RECURSIVE possible AS (
    SELECT user_id, email, city, run,
        (
            SELECT min(l.run) FROM users_by_run l
            WHERE l.user_id = u.user_id AND l.run > u.run AND (l.email != u.email OR l.city != u.city)
        ) AS closing_run
    FROM users_by_run u
), actual AS (
    (SELECT * FROM possible QUALIFY user_id IS NULL OR run = min(run) OVER (PARTITION BY user_id))
    UNION ALL
    SELECT p.* FROM actual a JOIN possible p ON p.user_id = a.user_id AND p.run = a.closing_run + 1
)
SELECT user_id, email, city, opening.run_at::DATE AS start_date, closing.run_at::DATE AS end_date,
    closing_run IS NULL AS is_current
FROM actual JOIN runs opening USING (run) LEFT JOIN runs closing ON closing.run = closing_run
