-- What the file watchers load, without the load times.
SELECT entity, _metadata_filename, _metadata_file_row_number, f AS field_values FROM csv_records WHERE reason IS NULL
