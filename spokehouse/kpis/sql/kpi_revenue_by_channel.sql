SELECT channel, count(*) AS total_rentals, $mean(price) AS avg_rental_revenue, $total(price) AS total_revenue
FROM validate_rentals
WHERE dq_status = 'VALID'
GROUP BY ALL
