WITH paused AS (
    SELECT *,
           coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                               + INTERVAL 30 MINUTE, true) AS opens
    FROM accepted_messages
    WHERE event_type <> 'system_error' AND user_id IS NOT NULL
      AND event_ts BETWEEN ingest_ts - INTERVAL 1 HOUR AND ingest_ts + INTERVAL 1 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM paused
)
SELECT user_id,
       min(event_ts) AS started_at,
       max(event_ts) AS ended_at,
       count(*) FILTER (event_type = 'pageview') AS page_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(amount_usd) FILTER (event_type = 'purchase'), 0) AS total_spent_usd
FROM numbered
GROUP BY user_id, visit
