-- The last-arrived version of each rental.
SELECT * FROM rental_versions QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY $arrival(DESC)) = 1
