-- The books as they stood after each month's loads, and the differences between them.
WITH dated AS (
    SELECT *, date_trunc('month', $utc(_load_timestamp))::DATE AS loaded_in,
        date_trunc('month', start_time)::DATE AS ride_month
    FROM rental_versions
    WHERE rental_id IS NOT NULL
), seen AS (
    SELECT ride_month, load_month, price::VARCHAR::DECIMAL(28, 9) AS amount,
        row_number() OVER (PARTITION BY load_month, rental_id ORDER BY $arrival(DESC)) = 1 AS counts
    FROM dated JOIN (SELECT DISTINCT loaded_in AS load_month FROM dated) ON loaded_in <= load_month
), books AS (
    SELECT ride_month, load_month, count(*) FILTER (counts) AS rentals,
        coalesce(sum(amount) FILTER (counts), 0) AS revenue
    FROM seen
    GROUP BY ALL
)
SELECT ride_month, load_month, rentals - lag(rentals, 1, 0) OVER months AS rental_change,
    round(revenue - lag(revenue, 1, 0) OVER months, 2)::DOUBLE AS revenue_change,
    rentals AS rentals_to_date, round(revenue, 2)::DOUBLE AS revenue_to_date
FROM books
WINDOW months AS (PARTITION BY ride_month ORDER BY load_month)
QUALIFY rental_change != 0 OR revenue != lag(revenue, 1, 0) OVER months
