-- The outer joins give an empty table one row that names its columns but is not counted.
WITH records AS (
    SELECT 'raw_stations' AS table_name, to_json(t) AS record FROM (SELECT 1) LEFT JOIN raw_stations t ON true
    UNION ALL SELECT 'raw_bikes', to_json(t) FROM (SELECT 1) LEFT JOIN raw_bikes t ON true
    UNION ALL SELECT 'raw_users', to_json(t) FROM (SELECT 1) LEFT JOIN raw_users t ON true
    UNION ALL SELECT 'raw_rentals', to_json(t) FROM (SELECT 1) LEFT JOIN raw_rentals t ON true
), cells AS (
    SELECT table_name, record ->> '_metadata_filename' AS source,
        unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell
    FROM records
), checked AS (
    SELECT *, CASE
        WHEN column_name IN ('latitude', 'longitude', 'capacity', 'odometer_km', 'battery_level', 'duration_sec',
            'distance_km', 'price') THEN $number(cell) IS NULL
        WHEN column_name = 'dob' OR suffix(column_name, '_date') THEN $date(cell) IS NULL
        WHEN suffix(column_name, '_time') THEN $time(cell) IS NULL
        WHEN prefix(column_name, 'is_') THEN $boolean(cell) IS NULL
        WHEN suffix(column_name, '_gps') THEN $point(cell) IS NULL
    END AS unreadable
    FROM cells
    WHERE NOT prefix(column_name, '_')
)
SELECT table_name, column_name, count(source) AS row_count, count(source) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    max(length(cell)) AS max_length,
    if(count(unreadable) > 0, count(*) FILTER (unreadable AND trim(cell, ' ') != ''), NULL) AS unparseable_count
FROM checked
GROUP BY ALL
