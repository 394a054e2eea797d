WITH RECURSIVE followed AS (
    SELECT user_id, session_id, [page] AS pages, min(place) AS done
    FROM numbered_views
    GROUP BY user_id, session_id, page
    UNION ALL
    SELECT user_id, session_id, list_append(pages, page), min(place)
    FROM followed JOIN numbered_views USING (user_id, session_id)
    WHERE place > done AND len(pages) < 4
    GROUP BY user_id, session_id, pages, page
    QUALIFY count(*) OVER (PARTITION BY pages, page) * 100
            >= (SELECT greatest(count(*), 500) FROM numbered_views WHERE place = 1)
)
SELECT pages[1] AS page_1, pages[2] AS page_2, pages[3] AS page_3, pages[4] AS page_4,
       len(pages)::INT AS page_count, count(*) AS session_count
FROM followed
WHERE len(pages) > 1
GROUP BY pages
