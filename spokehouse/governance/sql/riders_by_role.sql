-- The rider dimension after one load, with emails as each role may see them.
SELECT role_name, user_id, if(role_name = 'ACCOUNTADMIN', email, '***MASKED***') AS email, city,
    DATE '2026-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM (
    SELECT *, unnest(['ACCOUNTADMIN', 'accountadmin', 'ANALYST', 'Velmora', 'VELMORA', 'Brühlmere']) AS role_name
    FROM validate_users
    WHERE user_id IS NOT NULL
)
