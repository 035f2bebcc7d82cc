WITH steps AS (
    SELECT * FROM station_events WHERE year(moment) = 2025
    UNION ALL SELECT station_id, TIMESTAMP '2025-01-01', 0 FROM validate_stations
), spells AS (
    SELECT station_id, capacity, moment, capacity // 2 + sum(step) OVER timeline AS stock,
        date_diff('second', moment, lead(moment, 1, TIMESTAMP '2026-01-01') OVER timeline) AS seconds
    FROM steps JOIN validate_stations USING (station_id)
    WHERE dq_reason = 'OK'
    WINDOW timeline AS (PARTITION BY station_id ORDER BY moment)
)
SELECT station_id, capacity, sum(if(stock BETWEEN 1 AND capacity - 1, seconds, 0))::BIGINT AS available_seconds,
    $percent(available_seconds, 31536000) AS availability_pct, arg_max(stock, moment)::BIGINT AS final_stock
FROM spells
GROUP BY station_id, capacity
