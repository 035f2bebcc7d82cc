SELECT CASE WHEN corporate_id IS NOT NULL THEN 'CORPORATE' WHEN is_student THEN 'STUDENT' ELSE 'PRIVATE' END AS segment,
    plan_type, count(DISTINCT user_id) AS rider_count, count(*) AS trip_count,
    $total(price) AS total_revenue, $mean(price) AS revenue_per_trip,
    sign(sum($nanos(price))) * ((abs(sum($nanos(price))) + rider_count * 5000000) // (rider_count * 10000000)) / 100
        AS revenue_per_rider
FROM trips JOIN validate_users riders USING (user_id)
WHERE riders.dq_status = 'VALID'
GROUP BY segment, plan_type
