WITH ranked AS (
    SELECT user_id, [email, city] AS contact, $utc(_load_timestamp)::DATE AS start_date,
        row_number() OVER (PARTITION BY user_id ORDER BY registration_date NULLS FIRST, $arrival(ASC)) AS standing
    FROM user_profiles
    WHERE user_id IS NOT NULL
), days AS (
    SELECT DISTINCT user_id, start_date,
        arg_max(contact, standing) OVER (PARTITION BY user_id ORDER BY start_date) AS contact
    FROM ranked
), openings AS (
    SELECT user_id, contact[1] AS email, contact[2] AS city, start_date
    FROM days
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY user_id ORDER BY start_date)
)
SELECT *, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS end_date, end_date IS NULL AS is_current
FROM openings
