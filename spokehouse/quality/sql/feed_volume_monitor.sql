WITH loads AS (
    SELECT entity, $utc(_load_timestamp)::DATE AS load_date, count(*) AS loaded FROM raw_rows GROUP BY ALL
), calendar AS (
    SELECT entity, DATE '2025-01-01' + unnest(range(-28, 365))::INTEGER AS load_date
    FROM (VALUES ('stations'), ('bikes'), ('users'), ('rentals')) AS feeds(entity)
), days AS (
    SELECT entity, load_date, coalesce(loaded, 0) AS row_count,
        CASE WHEN load_date >= began + 7 THEN median(if(load_date >= began, coalesce(loaded, 0), NULL))
            OVER (PARTITION BY entity ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS usual_rows
    FROM calendar LEFT JOIN loads USING (entity, load_date)
    LEFT JOIN (SELECT entity, min(load_date) AS began FROM loads GROUP BY ALL) USING (entity)
)
SELECT *, CASE
    WHEN usual_rows IS NULL THEN 'NONE'
    WHEN row_count > 30 AND row_count > 3 * usual_rows THEN 'HIGH'
    WHEN usual_rows < 10 OR 3 * row_count >= usual_rows THEN 'NONE'
    WHEN row_count = 0 THEN 'MISSING'
    ELSE 'LOW'
END AS alert
FROM days
WHERE year(load_date) = 2025
