WITH activity AS (
    SELECT DISTINCT * FROM events_of_both_origins
    WHERE event_type <> 'system_error' AND user_id IS NOT NULL
), scoped AS (
    -- Every event once for its user's funnel, and once more for that of its session.
    SELECT *, unnest([s FOR s IN ['user', 'session ' || session_id] IF s IS NOT NULL]) AS scope,
           if(event_type = 'pageview', 'view ' || page, event_type) AS step
    FROM activity
), listing AS (
    SELECT user_id, scope, min(event_ts) AS listed FROM scoped
    WHERE step = 'view /products' GROUP BY ALL
), cart AS (
    SELECT user_id, scope, min(event_ts) AS carted FROM scoped JOIN listing USING (user_id, scope)
    WHERE step = 'view /cart' AND event_ts > listed GROUP BY ALL
), checkout AS (
    SELECT user_id, scope, min(event_ts) AS checked FROM scoped JOIN cart USING (user_id, scope)
    WHERE step = 'view /checkout' AND event_ts > carted GROUP BY ALL
), buying AS (
    SELECT user_id, scope, min(event_ts) AS bought FROM scoped JOIN checkout USING (user_id, scope)
    WHERE step = 'purchase' AND event_ts > checked GROUP BY ALL
), progress AS (
    SELECT user_id,
           max(list_count([listed, carted, checked, bought])) FILTER (scope = 'user') AS furthest,
           count(bought) FILTER (scope <> 'user') AS converted
    FROM listing
    LEFT JOIN cart USING (user_id, scope)
    LEFT JOIN checkout USING (user_id, scope)
    LEFT JOIN buying USING (user_id, scope)
    GROUP BY user_id
), totals AS (
    SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
           count(DISTINCT session_id) AS session_count,
           count(session_id) FILTER (event_type = 'pageview') AS page_count,
           count(session_id) FILTER (event_type = 'purchase') AS purchase_count,
           coalesce(sum(amount_usd) FILTER (event_type = 'purchase' AND session_id IS NOT NULL), 0)
               AS total_spent_usd
    FROM activity GROUP BY user_id
)
SELECT totals.*, coalesce(furthest, 0)::INT AS furthest_step,
       coalesce(converted, 0) AS converted_sessions
FROM totals LEFT JOIN progress USING (user_id)
