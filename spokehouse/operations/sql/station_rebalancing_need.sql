SELECT station_id, moment::DATE AS flow_date, count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow,
    max(greatest(-balance, 0))::BIGINT AS bikes_needed, max(greatest(balance, 0))::BIGINT AS docks_needed
FROM (SELECT *, sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM station_events)
GROUP BY ALL
