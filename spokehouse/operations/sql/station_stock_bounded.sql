-- Each station's events are replayed one by one, up to a closing event that moves nothing.
WITH steps AS (
    SELECT * FROM station_events WHERE year(moment) = 2025
    UNION ALL SELECT station_id, TIMESTAMP '2026-01-01', 0 FROM validate_stations
), replayed AS (
    SELECT station_id, list_reduce(
        list({'at': moment, 'bikes': step::BIGINT, 'empty': 0, 'full': 0, 'open': 0::BIGINT} ORDER BY moment, -step),
        lambda was, event: {
            'at': event.at,
            'bikes': least(greatest(was.bikes + event.bikes, 0), capacity),
            'empty': was.empty + if(was.bikes + event.bikes < 0, 1, 0),
            'full': was.full + if(was.bikes + event.bikes > capacity, 1, 0),
            'open': was.open + if(was.bikes BETWEEN 1 AND capacity - 1, date_diff('second', was.at, event.at), 0)
        },
        {'at': TIMESTAMP '2025-01-01', 'bikes': capacity // 2, 'empty': 0, 'full': 0, 'open': 0::BIGINT}
    ) AS closing
    FROM steps JOIN validate_stations USING (station_id)
    WHERE dq_reason = 'OK'
    GROUP BY station_id, capacity
)
SELECT station_id, closing.empty::BIGINT AS empty_departures, closing.full::BIGINT AS full_arrivals,
    closing.open AS available_seconds, closing.bikes AS final_stock
FROM replayed
