SELECT channel, count(*) AS total_rentals, $mean(price) AS avg_revenue FROM validate_rentals GROUP BY ALL
