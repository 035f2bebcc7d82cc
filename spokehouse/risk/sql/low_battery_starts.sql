WITH reports AS (
    SELECT bike_id, bike_type, battery_level, $utc(_load_timestamp)::DATE AS reported_on,
        row_number() OVER (ORDER BY $arrival(ASC)) AS turn
    FROM bike_reports
)
SELECT rental_id, t.bike_id, start_time, reported_on, battery_level
FROM trips t JOIN reports r ON t.bike_id = r.bike_id AND start_time::DATE - reported_on BETWEEN 1 AND 7
QUALIFY turn = max(turn) OVER (PARTITION BY rental_id) AND bike_type = 'EBIKE' AND battery_level < 15
