-- The KPIs, with each raw table standing for itself plus the landed files that it lacks.
WITH stations AS (FROM raw_stations UNION ALL FROM ingest_stations ANTI JOIN raw_stations USING (_metadata_filename)),
bikes AS (FROM raw_bikes UNION ALL FROM ingest_bikes ANTI JOIN raw_bikes USING (_metadata_filename)),
riders AS (FROM catch_up_users),
rentals AS (FROM raw_rentals UNION ALL FROM ingest_rentals ANTI JOIN raw_rentals USING (_metadata_filename))
SELECT * FROM (
    WITH raw_stations AS (FROM stations), raw_bikes AS (FROM bikes), raw_users AS (FROM riders),
        raw_rentals AS (FROM rentals)
    SELECT * FROM ($statement(kpi_metrics))
)
