SELECT rental_id, user_ok, bike_ok, station_ok,
    if(rental_id IN (SELECT rental_id FROM validate_rentals), 'ADMITTED', 'WAITING') AS admission
FROM checked_rentals
WHERE rental_id IS NOT NULL
