SELECT * EXCLUDE (start_gps, end_gps, _load_timestamp, validated_at), TIMESTAMP '2026-01-01' AS ingestion_ts,
    (duration_sec < 60 OR speed_kmh > 80 OR (distance_km = 0 AND duration_sec > 300)) IS TRUE AS is_flagged
FROM validate_rentals
