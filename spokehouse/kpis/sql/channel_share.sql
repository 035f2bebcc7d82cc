SELECT channel, total_rentals, $percent(total_rentals, everything) AS share_pct
FROM (
    SELECT channel, count(*) AS total_rentals, sum(count(*)) OVER () AS everything
    FROM validate_rentals
    GROUP BY channel
)
