SELECT * EXCLUDE (run), TIMESTAMPTZ '2026-01-01 00:00:00+00' AS validated_at FROM bikes_by_run WHERE run = 4
