SELECT rental_id, user_id, device_info, count(DISTINCT user_id) OVER (PARTITION BY device_info) AS account_count
FROM trips
WHERE device_info LIKE '%#%'
QUALIFY account_count >= 3
