WITH zones AS (
    SELECT city_zone, grouping(city_zone) = 1 AS is_network, count(*) AS stations,
        sum(empty_departures)::BIGINT AS empty_departures, sum(full_arrivals)::BIGINT AS full_arrivals,
        sum(available_seconds) AS seconds
    FROM station_stock_bounded JOIN validate_stations USING (station_id)
    GROUP BY ROLLUP (city_zone)
)
SELECT * EXCLUDE (seconds), $percent(seconds, stations * 31536000) AS availability_pct FROM zones WHERE stations > 0
