-- The validated stations as each run sees them.
WITH winners AS (
    SELECT * FROM raw_stations JOIN runs ON $utc(_load_timestamp) < horizon
    QUALIFY row_number() OVER (
        PARTITION BY run, station_id ORDER BY $date(install_date) DESC NULLS FIRST, $arrival(DESC)
    ) = 1
), typed AS (
    SELECT run, station_id, trim(station_name, ' ') AS station_name,
        round($decimal(latitude), 6)::DOUBLE AS latitude,
        round($decimal(longitude), 6)::DOUBLE AS longitude,
        if($whole(capacity) < 0, NULL, $whole(capacity)) AS capacity,
        neighborhood, upper(trim(city_zone, ' ')) AS city_zone, $date(install_date) AS install_date,
        coalesce(MAP {
            'active': 'ACTIVE', 'in_service': 'ACTIVE', 'inactive': 'INACTIVE', 'out_of_service': 'INACTIVE'
        }[lower(status)], 'UNKNOWN') AS status
    FROM winners
), judged AS (
    SELECT *, coalesce(
        if(station_id IS NULL, 'MISSING_ID', NULL),
        if(station_name IS NULL, 'MISSING_NAME', NULL),
        if(latitude + longitude IS NULL, 'INVALID_GEO', NULL),
        if(capacity IS NULL, 'INVALID_CAPACITY', NULL)
    ) AS defect
    FROM typed
)
SELECT * EXCLUDE (defect), if(defect IS NULL, 'VALID', 'INVALID') AS dq_status, coalesce(defect, 'OK') AS dq_reason
FROM judged
