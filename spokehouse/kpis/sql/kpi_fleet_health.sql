SELECT *, $percent(healthy_bikes, total_bikes) AS fleet_health_index
FROM (SELECT count(*) FILTER (faults = '') AS healthy_bikes, count(*) AS total_bikes FROM bike_faults)
