SELECT _metadata_filename, _metadata_file_row_number, _load_timestamp, rental_id,
    $instant(start_time) AS start_utc, $instant(end_time) AS end_utc,
    (epoch(end_utc) - epoch(start_utc))::BIGINT AS elapsed_sec
FROM raw_rentals
