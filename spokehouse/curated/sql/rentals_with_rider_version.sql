SELECT rental_id, t.user_id, start_time, start_date AS version_start, email, city, is_current
FROM trips t ASOF LEFT JOIN dim_users_scd2 v ON t.user_id = v.user_id AND start_time::DATE >= start_date
