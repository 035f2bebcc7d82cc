-- What the daily sketches estimate.
SELECT report_date, channel, count(*) AS trip_count, count(DISTINCT user_id) AS riders
FROM (SELECT *, start_time::DATE + unnest(range(30))::INTEGER AS report_date FROM trips WHERE user_id IS NOT NULL)
WHERE year(report_date) = 2025
GROUP BY ALL
