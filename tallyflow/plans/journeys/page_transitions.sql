SELECT page AS from_page, next_page AS to_page,
       count(*) AS move_count,
       count(DISTINCT (user_id, session_id)) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS move_share
FROM numbered_views
WHERE next_page IS NOT NULL
GROUP BY page, next_page
