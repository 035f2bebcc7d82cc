-- Every raw bike row, cleaned and judged.
WITH typed AS (
    SELECT bike_id,
        coalesce(MAP {
            'classic': 'CLASSIC', 'regular': 'CLASSIC', 'ebike': 'EBIKE', 'electric': 'EBIKE'
        }[lower(trim(bike_type, ' '))], 'UNKNOWN') AS bike_type,
        coalesce(MAP {
            'available': 'ACTIVE', 'active': 'ACTIVE', 'in_service': 'ACTIVE',
            'inactive': 'INACTIVE', 'out_of_service': 'INACTIVE', 'repair': 'INACTIVE'
        }[lower(status)], 'UNKNOWN') AS status,
        $date(purchase_date) AS purchase_date, $date(last_service_date) AS last_service_date,
        if($number(odometer_km) < 0, NULL, $number(odometer_km)) AS odometer_km,
        if($number(battery_level) NOT BETWEEN 0 AND 100, NULL, $number(battery_level)) AS battery_level,
        firmware_version, COLUMNS('^_')
    FROM raw_bikes
), judged AS (
    SELECT *, coalesce(
        if(bike_id IS NULL, 'MISSING_ID', NULL),
        if(bike_type = 'UNKNOWN', 'INVALID_TYPE', NULL),
        if(odometer_km IS NULL, 'INVALID_ODOMETER', NULL),
        if(bike_type = 'EBIKE' AND battery_level IS NULL, 'INVALID_BATTERY', NULL),
        if(last_service_date < purchase_date, 'INVALID_SERVICE_DATE', NULL)
    ) AS defect
    FROM typed
)
SELECT * EXCLUDE (defect), if(defect IS NULL, 'VALID', 'INVALID') AS dq_status, coalesce(defect, 'OK') AS dq_reason
FROM judged
