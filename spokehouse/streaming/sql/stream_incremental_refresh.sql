SELECT * EXCLUDE (ingestion_ts) FROM incremental_refresh
