WITH sessions AS (
    SELECT first(page ORDER BY event_ts, record_id)
               FILTER (event_type = 'pageview' AND page IS NOT NULL) AS landing_page,
           count(*) AS events,
           bool_or(event_type = 'purchase') AS converted,
           sum(amount_usd) FILTER (event_type = 'purchase') AS spent
    FROM (SELECT DISTINCT * FROM user_records WHERE session_id IS NOT NULL)
    GROUP BY user_id, session_id
)
SELECT landing_page,
       count(*) AS session_count,
       count(*) FILTER (events = 1) AS bounce_count,
       count(*) FILTER (converted) AS converted_count,
       converted_count / session_count AS conversion_rate,
       coalesce(sum(spent), 0) AS revenue_usd
FROM sessions
WHERE landing_page IS NOT NULL
GROUP BY landing_page
