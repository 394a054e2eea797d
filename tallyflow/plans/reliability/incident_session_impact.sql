WITH critical AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
           count(*) AS events, count(*) FILTER (event_type = 'system_error') AS errors,
           window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS run
    FROM accepted_records
    GROUP BY window_start
    HAVING errors * 10 >= events
), incidents AS (
    SELECT min(window_start) AS incident_start,
           max(window_start) + INTERVAL 5 MINUTE AS incident_end,
           sum(events)::BIGINT AS event_count, sum(errors)::BIGINT AS error_count
    FROM critical
    GROUP BY run
), sessions AS (
    SELECT min(event_ts) AS first_ts, max(event_ts) AS last_ts,
           bool_or(event_type = 'purchase') AS bought
    FROM user_records
    WHERE session_id IS NOT NULL
    GROUP BY user_id, session_id
)
SELECT incidents.*, count(first_ts) AS touched_sessions, count(*) FILTER (bought) AS buying_sessions
FROM incidents LEFT JOIN sessions ON first_ts < incident_end AND last_ts >= incident_start
GROUP BY ALL
