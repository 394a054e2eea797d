WITH hours AS (
    SELECT event_type, region, time_bucket(INTERVAL 1 HOUR, window_start, 'UTC') AS hour_start,
           sum(event_count)::BIGINT AS events
    FROM current_metrics
    GROUP BY ALL
)
SELECT event_type, region, own.hour_start, own.events AS event_count,
       (sum(past.events) FILTER (past.hour_start > own.hour_start - INTERVAL 24 HOUR))::BIGINT
           AS trailing_day_count,
       (sum(past.events) FILTER (
           past.hour_start >= time_bucket(INTERVAL 24 HOUR, own.hour_start, 'UTC')))::BIGINT
           AS day_to_date_count,
       max(past.events) FILTER (past.hour_start = own.hour_start - INTERVAL 24 HOUR)
           AS previous_day_count,
       100 * (own.events - previous_day_count) / nullif(previous_day_count, 0) AS change_pct
FROM hours AS own JOIN hours AS past USING (event_type, region)
WHERE past.hour_start BETWEEN own.hour_start - INTERVAL 24 HOUR AND own.hour_start
GROUP BY event_type, region, own.hour_start, own.events
