WITH days AS (
    SELECT city_zone, bike_id, start_time, end_time, unnest([start_time::DATE, start_time::DATE + 1]) AS usage_date
    FROM trips LEFT JOIN validate_stations ON station_id = start_station_id
    WHERE bike_id IS NOT NULL AND end_time > start_time AND end_time <= start_time + INTERVAL 24 HOURS
), spans AS (
    SELECT city_zone, usage_date, bike_id, greatest(start_time, usage_date) AS since,
        least(end_time, usage_date + INTERVAL 1 DAY) AS till
    FROM days WHERE till > since
), fresh AS (
    -- Each span from where the bike's earlier spans leave off.
    SELECT * REPLACE (greatest(since, max(till) OVER earlier) AS since) FROM spans
    WINDOW earlier AS (
        PARTITION BY city_zone, usage_date, bike_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), moments AS (
    SELECT a.city_zone, a.usage_date, a.since, count(DISTINCT b.bike_id) AS bikes_out
    FROM spans a JOIN spans b ON a.city_zone IS NOT DISTINCT FROM b.city_zone AND a.usage_date = b.usage_date
    WHERE b.since <= a.since AND a.since < b.till
    GROUP BY ALL
), peaks AS (
    FROM moments QUALIFY row_number() OVER (PARTITION BY city_zone, usage_date ORDER BY bikes_out DESC, since) = 1
)
SELECT p.city_zone, p.usage_date, count(DISTINCT bike_id) AS bikes_used,
    sum(greatest(date_diff('second', f.since, till), 0))::BIGINT AS bike_seconds,
    bikes_out AS peak_bikes_out, p.since AS peak_time
FROM peaks p JOIN fresh f ON p.city_zone IS NOT DISTINCT FROM f.city_zone AND p.usage_date = f.usage_date
GROUP BY ALL
