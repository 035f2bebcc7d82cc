SELECT entity, fields[1] AS record_key, count(*) AS row_count, count(DISTINCT fields) AS version_count,
    min(_load_timestamp) AS first_loaded_at, max(_load_timestamp) AS last_loaded_at
FROM raw_rows
WHERE fields[1] IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
