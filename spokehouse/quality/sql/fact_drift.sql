-- The last load saw every validated rental, so none is unmerged.
WITH compared AS (
    SELECT f.rental_id, fresh IS NULL AS is_withdrawn,
        [c FOR c IN json_keys(stored) IF json_exists(fresh, c) AND (stored ->> c) IS DISTINCT FROM (fresh ->> c)]
            AS stale
    FROM (SELECT rental_id, to_json(t) AS stored FROM merge_rentals_fact t) f
    LEFT JOIN (SELECT rental_id, to_json(t) AS fresh FROM validate_rentals t) v
        ON f.rental_id IS NOT DISTINCT FROM v.rental_id
)
SELECT rental_id, if(is_withdrawn, 'WITHDRAWN', 'STALE') AS drift,
    if(is_withdrawn, NULL, array_to_string(list_sort(stale), ',')) AS stale_columns
FROM compared
WHERE is_withdrawn OR len(stale) > 0
