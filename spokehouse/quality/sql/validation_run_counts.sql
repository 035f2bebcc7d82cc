-- The log of validation runs, without the measured run times.
WITH validated AS (
    SELECT run, 'stations' AS entity, dq_status FROM stations_by_run
    UNION ALL SELECT run, 'bikes', dq_status FROM bikes_by_run
    UNION ALL SELECT run, 'users', dq_status FROM users_by_run
    UNION ALL SELECT run, 'rentals', dq_status FROM rentals_by_run
), seen AS (
    SELECT run, entity, fields[:1] AS id FROM raw_rows JOIN runs ON $utc(_load_timestamp) < horizon
), entries AS (
    SELECT run, run_at, unnest(['stations', 'bikes', 'users', 'rentals']) AS entity FROM runs
), counted AS (
    SELECT run, run_at, entity, coalesce(COLUMNS('^n_'), 0)
    FROM entries
    LEFT JOIN (
        SELECT run, entity, count(*) AS n_raw, count(DISTINCT id) AS n_ids FROM seen GROUP BY ALL
    ) USING (run, entity)
    LEFT JOIN (
        SELECT run, entity, count(*) AS n_kept, count(*) FILTER (dq_status = 'INVALID') AS n_invalid
        FROM validated GROUP BY ALL
    ) USING (run, entity)
)
SELECT run AS batch_id, entity, run_at AS load_time, n_raw AS raw_rows,
    n_raw - lag(n_raw, 1, 0) OVER (PARTITION BY entity ORDER BY run) AS new_raw_rows,
    n_kept AS validated_rows, n_invalid AS dq_failures,
    if(entity = 'rentals', n_ids - n_kept, 0) AS orphan_rows, 'SUCCESS' AS status
FROM counted
