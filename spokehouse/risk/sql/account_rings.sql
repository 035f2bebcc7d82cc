WITH RECURSIVE holders AS (
    SELECT user_id, unnest(['email ' || email, 'phone ' || phone]) AS identifier
    FROM validate_users WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, 'handset ' || device_info
    FROM trips JOIN validate_users USING (user_id) WHERE device_info LIKE '%#%'
), spokes AS (
    SELECT user_id, max(user_id) OVER (PARTITION BY identifier) AS other FROM holders WHERE identifier IS NOT NULL
), links AS (
    SELECT unnest([user_id, other]) AS sender, unnest([other, user_id]) AS receiver FROM spokes
), smallest(user_id, ring_id) USING KEY (user_id) AS (
    -- Each account passes on the smallest id it has heard of, until nobody hears of a smaller one.
    SELECT DISTINCT sender, sender FROM links
    UNION ALL
    SELECT receiver, min(news.ring_id)
    FROM smallest news JOIN links ON sender = news.user_id JOIN recurring.smallest known ON known.user_id = receiver
    WHERE news.ring_id < known.ring_id
    GROUP BY receiver
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM smallest QUALIFY ring_size > 1
