WITH fresh AS (
    SELECT user_id, session_id,
           min(event_ts) AS started_at,
           max(event_ts) AS ended_at,
           count(*) FILTER (event_type = 'pageview') AS pages,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           coalesce(sum(duration_ms) FILTER (event_type = 'pageview'), 0)::BIGINT AS duration,
           coalesce(sum(amount_usd) FILTER (event_type = 'purchase'), 0) AS spent,
           first(page ORDER BY event_ts DESC, page DESC)
               FILTER (event_type = 'pageview' AND page IS NOT NULL) AS page
    FROM accepted_messages
    WHERE event_type <> 'system_error' AND user_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, session_id,
       least(fresh.started_at, stored.started_at) AS started_at,
       greatest(fresh.ended_at, stored.ended_at) AS ended_at,
       pages + coalesce(page_count, 0) AS page_count,
       purchases + coalesce(purchase_count, 0) AS purchase_count,
       duration + coalesce(total_duration_ms, 0) AS total_duration_ms,
       spent + coalesce(total_spent_usd, 0) AS total_spent_usd,
       if(stored.ended_at > fresh.ended_at, coalesce(last_page, page), coalesce(page, last_page))
           AS last_page
FROM fresh LEFT JOIN session_store AS stored USING (user_id, session_id)
UNION ALL BY NAME
SELECT * EXCLUDE (written_at) FROM session_store ANTI JOIN fresh USING (user_id, session_id)
