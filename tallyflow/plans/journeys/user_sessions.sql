SELECT user_id, session_id,
       min(event_ts) AS started_at,
       max(event_ts) AS ended_at,
       count(*) FILTER (event_type = 'pageview') AS page_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(duration_ms) FILTER (event_type = 'pageview'), 0)::BIGINT AS total_duration_ms,
       coalesce(sum(amount_usd) FILTER (event_type = 'purchase'), 0) AS total_spent_usd,
       first(page ORDER BY event_ts DESC, page DESC)
           FILTER (event_type = 'pageview' AND page IS NOT NULL) AS last_page
FROM user_records
WHERE session_id IS NOT NULL
GROUP BY ALL
