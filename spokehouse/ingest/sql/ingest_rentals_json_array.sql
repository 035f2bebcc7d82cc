SELECT * FROM json_rentals WHERE _metadata_filename LIKE '%.json'
