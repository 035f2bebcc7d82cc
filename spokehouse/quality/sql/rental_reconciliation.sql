WITH fates AS (
    SELECT _metadata_filename, CASE
        WHEN user_ok IS NULL THEN 'SUPERSEDED'
        WHEN user_ok AND bike_ok AND station_ok THEN dq_status
        ELSE 'ORPHAN'
    END AS fate
    FROM raw_rentals LEFT JOIN checked_rentals USING (_metadata_filename, _metadata_file_row_number, _load_timestamp)
)
SELECT _metadata_filename, count(*) AS raw_rows, count(*) FILTER (fate = 'SUPERSEDED') AS superseded_rows,
    count(*) FILTER (fate = 'ORPHAN') AS orphan_rows, count(*) FILTER (fate = 'INVALID') AS invalid_rows,
    count(*) FILTER (fate = 'VALID') AS valid_rows
FROM fates
GROUP BY ALL
