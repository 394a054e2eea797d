WITH paused AS (
    SELECT *,
           coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                               + INTERVAL 30 MINUTE, true) AS opens
    FROM user_records
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_number
    FROM paused
)
SELECT user_id, visit_number,
       min(event_ts) AS started_at,
       max(event_ts) AS ended_at,
       count(*) FILTER (event_type = 'pageview') AS page_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT session_id) AS session_id_count
FROM numbered
GROUP BY ALL
