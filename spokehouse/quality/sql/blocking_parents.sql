WITH links AS (
    SELECT 'users' AS entity, user_id AS record_key, dq_reason, price
    FROM latest_rentals LEFT JOIN validate_users USING (user_id)
    UNION ALL
    SELECT 'bikes', bike_id, dq_reason, price FROM latest_rentals LEFT JOIN validate_bikes USING (bike_id)
    UNION ALL
    SELECT 'stations', start_station_id, dq_reason, price
    FROM latest_rentals LEFT JOIN validate_stations ON station_id = start_station_id
)
SELECT entity, record_key, coalesce(dq_reason, if(record_key IS NULL, 'NOT_NAMED', 'NOT_DELIVERED')) AS reason,
    count(*) AS blocked_rentals, $total(price) AS blocked_revenue
FROM links
WHERE reason != 'OK'
GROUP BY ALL
