SELECT station_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow
FROM station_events
GROUP BY ALL
