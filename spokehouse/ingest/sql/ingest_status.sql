SELECT entity, _metadata_filename AS file_path, 'LOADED' AS status, count(*) AS rows_loaded,
    count(DISTINCT _load_timestamp) AS load_count, max(_load_timestamp) AS last_loaded_at, 0 AS pending_lines
FROM raw_rows
GROUP BY ALL
UNION ALL
SELECT loader, file_path, 'PENDING', 0, 0, NULL, line_count
FROM list_landing_files ANTI JOIN raw_rows ON entity = loader AND _metadata_filename = file_path
WHERE loader IS NOT NULL
