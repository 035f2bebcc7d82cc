WITH records AS (
    SELECT 'rentals' AS entity, rental_id AS record_key, NULL::DATE AS dated, COLUMNS('^_') FROM raw_rentals
    UNION ALL SELECT 'users', user_id, $date(registration_date), COLUMNS('^_') FROM raw_users
    UNION ALL SELECT 'bikes', bike_id, $date(last_service_date), COLUMNS('^_') FROM raw_bikes
    UNION ALL SELECT 'stations', station_id, coalesce($date(install_date), 'infinity'), COLUMNS('^_') FROM raw_stations
), kept AS (
    SELECT * EXCLUDE (dated), count(*) OVER (PARTITION BY entity, record_key) - 1 AS superseded_rows FROM records
    QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY dated DESC NULLS LAST, $arrival(DESC)) = 1
), wanted AS (
    SELECT rental_id, unnest(['rentals', 'users', 'bikes', 'stations']) AS feed,
        unnest([rental_id, user_id, bike_id, start_station_id]) AS id
    FROM validate_rentals
)
SELECT rental_id, kept.* FROM wanted JOIN kept ON entity = feed AND record_key IS NOT DISTINCT FROM id
