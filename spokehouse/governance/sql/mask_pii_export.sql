SELECT 'ACCOUNTADMIN' AS role_name, rental_id, user_id, start_station_id, start_time, email, phone, start_gps, end_gps
FROM trips LEFT JOIN validate_users USING (user_id)
UNION ALL
SELECT 'ANALYST', rental_id, user_id, start_station_id, start_time,
    '***MASKED***', '***MASKED***', '***MASKED***', '***MASKED***'
FROM trips
