SELECT file_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) AS line_count, max(landed_at) AS landed_at,
    if(
        regexp_full_match(file_path, '(?s)(Stations|Bikes|Rentals)/.*\.csv|Users/.*'),
        lower(split_part(file_path, '/', 1)),
        NULL
    ) AS loader
FROM landing_lines
GROUP BY file_path
