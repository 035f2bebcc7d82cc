-- Every record of the files that a CSV loader takes, with its fields or the reason for refusing it.
WITH lines AS (
    SELECT file_path, line_no, loader AS entity, line_text, regexp_replace(line_text, '\r$', '') || ',' AS body,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_number
    FROM landing_lines JOIN list_landing_files USING (file_path)
    WHERE loader IS NOT NULL AND line_text NOT IN ('', chr(13))
), cut AS (
    SELECT *, regexp_extract_all(body, '("([^"]|"")*"|[^",]*),') AS cells,
        len(cells) = MAP {'stations': 9, 'bikes': 8, 'users': 14, 'rentals': 16}[entity]
            AND array_to_string(cells, '') = body AS is_sound
    FROM lines
    WHERE record_number > 0
)
SELECT file_path, line_no, entity, line_text,
    CASE
        WHEN NOT is_sound THEN 'MALFORMED'
        WHEN entity = 'users' AND NOT bool_and(is_sound) OVER (PARTITION BY file_path) THEN 'FILE_REJECTED'
    END AS reason,
    [if(cell[1] = '"', replace(cell[2:-3], '""', '"'), nullif(cell[:-2], '')) FOR cell IN cells] AS f,
    file_path AS _metadata_filename, record_number AS _metadata_file_row_number,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _load_timestamp
FROM cut
