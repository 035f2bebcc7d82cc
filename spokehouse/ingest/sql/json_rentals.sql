-- The rental objects of both kinds of JSON file.
WITH documents AS (
    SELECT file_path, try_cast(string_agg(line_text, chr(10) ORDER BY line_no) AS JSON) AS document
    FROM landing_lines
    WHERE file_path LIKE 'Rentals/%.json'
    GROUP BY file_path
), elements AS (
    SELECT file_path, unnest(range(1, json_array_length(document)::BIGINT + 1)) AS place,
        unnest(json_extract(document, '$[*]')) AS item
    FROM documents
), objects AS (
    SELECT * FROM elements QUALIFY bool_and((json_type(item) = 'OBJECT') IS TRUE) OVER (PARTITION BY file_path)
    UNION ALL
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no), try_cast(line_text AS JSON)
    FROM landing_lines
    WHERE file_path LIKE 'Rentals/%.ndjson' AND regexp_matches(line_text, '[^ \t\r]')
)
SELECT item ->> 'rental_id' AS rental_id, item ->> 'user_id' AS user_id, item ->> 'bike_id' AS bike_id,
    item ->> 'start_station_id' AS start_station_id, item ->> 'end_station_id' AS end_station_id,
    item ->> 'start_time' AS start_time, item ->> 'end_time' AS end_time, item ->> 'duration_sec' AS duration_sec,
    item ->> 'distance_km' AS distance_km, item ->> 'price' AS price, item ->> 'plan_type' AS plan_type,
    item ->> 'channel' AS channel, item ->> 'device_info' AS device_info, item ->> 'start_gps' AS start_gps,
    item ->> 'end_gps' AS end_gps, item ->> 'is_flagged' AS is_flagged,
    file_path AS _metadata_filename, place AS _metadata_file_row_number,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _load_timestamp
FROM objects
WHERE json_type(item) = 'OBJECT'
