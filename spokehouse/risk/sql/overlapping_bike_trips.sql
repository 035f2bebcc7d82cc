WITH timed AS (SELECT * FROM trips WHERE start_time < end_time)
SELECT a.rental_id AS rental_id_a, b.rental_id AS rental_id_b, bike_id,
    date_diff('second', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time)) AS overlap_sec
FROM timed a JOIN timed b USING (bike_id)
WHERE a.rental_id < b.rental_id AND overlap_sec > 0
