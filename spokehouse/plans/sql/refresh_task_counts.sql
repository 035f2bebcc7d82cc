-- The log of the refresh tasks, without their run times.
WITH records AS (
    SELECT run, rental_id AS id, dq_status,
        json_merge_patch(to_json(r), '{"run": null, "_load_timestamp": null}')::VARCHAR AS content
    FROM rentals_by_run r
), compared AS (
    SELECT coalesce(new.run, old.run + 1) AS run, old.content AS was, new.content AS is_now, new.dq_status
    FROM records old FULL JOIN records new ON new.run = old.run + 1 AND new.id IS NOT DISTINCT FROM old.id
), merged AS (
    SELECT run, row_number() OVER life = 1 AS is_new, first(dq_status) OVER life AS stored_status,
        (price, duration_sec) IS DISTINCT FROM lag((price, duration_sec)) OVER life AS differs, rental_id,
        duration_sec < 60 OR first(speed_kmh) OVER life > 80
            OR (first(distance_km) OVER life = 0 AND duration_sec > 300) AS fires
    FROM rentals_by_run WINDOW life AS (PARTITION BY rental_id ORDER BY run)
), sizes AS (
    SELECT run, count(*) FILTER (is_new) AS inserted, count(*) FILTER (differs AND NOT is_new) AS corrected,
        sum(count(*) FILTER (is_new)) OVER (ORDER BY run)::BIGINT AS stored,
        sum(count(*) FILTER (is_new AND stored_status = 'INVALID')) OVER (ORDER BY run)::BIGINT AS failures
    FROM runs LEFT JOIN merged USING (run) GROUP BY run
), first_flags AS (SELECT min(run) AS flagged_in FROM merged WHERE fires GROUP BY rental_id),
logged AS (
    SELECT run, 'capture' AS task, count(is_now) FILTER (was IS NULL) AS rows_inserted,
        count(*) FILTER (was != is_now) AS rows_updated, count(was) FILTER (is_now IS NULL) AS rows_deleted,
        count(is_now) AS row_count, count(*) FILTER (dq_status = 'INVALID') AS dq_failures
    FROM runs LEFT JOIN compared USING (run) GROUP BY run
    UNION ALL SELECT run, 'merge', inserted, corrected, 0, stored, failures FROM sizes
    UNION ALL
    SELECT run, 'flag', 0, (SELECT count(*) FROM first_flags WHERE flagged_in = run), 0, stored, failures FROM sizes
)
SELECT run AS batch_id, task, run_at AS load_time, logged.* EXCLUDE (run, task), 'SUCCESS' AS status
FROM logged JOIN runs USING (run)
