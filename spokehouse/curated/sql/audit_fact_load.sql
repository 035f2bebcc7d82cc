SELECT 'RENTALS_FINAL' AS table_name, run_at AS load_time,
    (SELECT count(DISTINCT [rental_id]) FROM rentals_by_run r WHERE r.run IN (2, runs.run)) AS row_count,
    'SUCCESS' AS status
FROM runs
WHERE run IN (2, 4)
