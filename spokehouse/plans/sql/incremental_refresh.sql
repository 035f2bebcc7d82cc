WITH inserted AS (
    SELECT * EXCLUDE (run, start_gps, end_gps, _load_timestamp, run_at, horizon), run_at AS ingestion_ts
    FROM rentals_by_run JOIN runs USING (run)
    QUALIFY run = min(run) OVER (PARTITION BY rental_id)
)
SELECT i.* REPLACE (r.price AS price, r.duration_sec AS duration_sec),
    bool_or((r.duration_sec < 60 OR i.speed_kmh > 80 OR (i.distance_km = 0 AND r.duration_sec > 300)) IS TRUE)
        OVER (PARTITION BY i.rental_id) AS is_flagged
FROM inserted i JOIN rentals_by_run r ON i.rental_id IS NOT DISTINCT FROM r.rental_id
QUALIFY r.run = max(r.run) OVER (PARTITION BY i.rental_id)
