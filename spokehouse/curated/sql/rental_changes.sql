WITH earlier AS (SELECT * EXCLUDE (run, _load_timestamp) FROM rentals_by_run WHERE run = 3),
later AS (SELECT * EXCLUDE (run, _load_timestamp) FROM rentals_by_run WHERE run = 4),
fresh AS (SELECT * FROM later EXCEPT SELECT * FROM earlier)
SELECT rental_id,
    if(EXISTS (FROM earlier e WHERE e.rental_id IS NOT DISTINCT FROM f.rental_id), 'UPDATE', 'INSERT') AS change_type,
    * EXCLUDE (rental_id)
FROM fresh f
UNION ALL
SELECT rental_id, 'DELETE', * EXCLUDE (rental_id)
FROM earlier e ANTI JOIN later l ON e.rental_id IS NOT DISTINCT FROM l.rental_id
