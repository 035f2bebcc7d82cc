SELECT * FROM latest_rentals WHERE rental_id IS NOT NULL
