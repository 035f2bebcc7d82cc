SELECT * FROM raw_users
UNION ALL
SELECT * FROM ingest_users ANTI JOIN raw_users USING (_metadata_filename)
