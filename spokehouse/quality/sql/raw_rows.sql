-- The rows of all four raw tables, with their feed columns as a list.
SELECT 'stations' AS entity, [*COLUMNS('^[^_]')] AS fields, COLUMNS('^_') FROM raw_stations
UNION ALL SELECT 'bikes', [*COLUMNS('^[^_]')], COLUMNS('^_') FROM raw_bikes
UNION ALL SELECT 'users', [*COLUMNS('^[^_]')], COLUMNS('^_') FROM raw_users
UNION ALL SELECT 'rentals', [*COLUMNS('^[^_]')], COLUMNS('^_') FROM raw_rentals
