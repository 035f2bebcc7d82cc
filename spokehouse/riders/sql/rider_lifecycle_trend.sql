WITH histories AS (
    SELECT list(DISTINCT date_trunc('month', start_time)::DATE) AS months
    FROM trips
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY user_id
), states AS (
    SELECT month_start, list_contains(months, month_start) AS rides,
        list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS rode,
        list_min(months) = month_start AS is_first
    FROM (SELECT months, make_date(2025, unnest(range(1, 13)), 1) AS month_start FROM histories)
)
SELECT month_start, count(*) FILTER (rides) AS active_riders, count(*) FILTER (is_first) AS new_riders,
    count(*) FILTER (rides AND rode) AS retained_riders,
    count(*) FILTER (NOT rode AND NOT is_first) AS returned_riders, count(*) FILTER (NOT rides) AS lapsed_riders
FROM states
WHERE rides OR rode
GROUP BY month_start
