SELECT time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, page))::INT AS position,
       page, count(*) AS view_count, avg(duration_ms) AS avg_duration_ms
FROM accepted_messages
WHERE event_type = 'pageview' AND page IS NOT NULL
GROUP BY hour_start, page
QUALIFY position <= 10
