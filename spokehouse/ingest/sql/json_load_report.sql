WITH filled AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
    FROM landing_lines WHERE file_path LIKE 'Rentals/%.ndjson' AND regexp_matches(line_text, '[^ \t\r]')
), skipped AS (
    FROM filled ANTI JOIN json_rentals ON file_path = _metadata_filename AND place = _metadata_file_row_number
), texts AS (
    SELECT file_path, count(*) AS line_count, string_agg(line_text, '' ORDER BY line_no) AS content
    FROM landing_lines WHERE file_path LIKE 'Rentals/%.json' OR file_path LIKE 'Rentals/%.ndjson'
    GROUP BY ALL
), totals AS (
    SELECT file_path, (SELECT count(*) FROM json_rentals WHERE _metadata_filename = file_path) AS rows_loaded,
        (SELECT count(*) FROM skipped WHERE skipped.file_path = texts.file_path) AS lines_skipped,
        if(file_path LIKE '%.json' AND translate(content, E' \t\r', '') != '[]', line_count, 0) AS lines_at_stake
    FROM texts
), files AS (
    SELECT *, lines_skipped + if(rows_loaded = 0, lines_at_stake, 0) AS lines_refused FROM totals
)
SELECT file_path, line_no, 'MALFORMED' AS status, rows_loaded, lines_refused, line_text
FROM skipped JOIN files USING (file_path)
UNION ALL
SELECT file_path, NULL, ['EMPTY', 'LOADED', 'REJECTED', 'PARTIAL'][1 + sign(rows_loaded) + 2 * sign(lines_refused)],
    rows_loaded, lines_refused, NULL
FROM files
