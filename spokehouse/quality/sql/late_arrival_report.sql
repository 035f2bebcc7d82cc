WITH arrivals AS (
    SELECT $utc(_load_timestamp)::DATE AS load_date,
        row_number() OVER (PARTITION BY rental_id ORDER BY $arrival(ASC)) = 1 AS is_new,
        load_date - end_time::DATE AS delay
    FROM rental_versions
    WHERE rental_id IS NOT NULL
)
SELECT load_date, count(*) FILTER (is_new) AS new_rentals, count(*) FILTER (NOT is_new) AS repeat_rows,
    count(*) FILTER (is_new AND delay > 1) AS late_rentals,
    count(*) FILTER (is_new AND delay > 30) AS very_late_rentals,
    (max(delay) FILTER (is_new))::INTEGER AS max_delay_days
FROM arrivals
GROUP BY ALL
