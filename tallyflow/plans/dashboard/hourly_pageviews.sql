WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, window_start, 'UTC') AS bucket_start,
           sum(event_count) AS views
    FROM message_metrics
    WHERE width_minutes = 5 AND event_type = 'pageview'
      AND window_start BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
    GROUP BY ALL
), grid AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR))
               AS bucket_start
    FROM hours
)
SELECT bucket_start, coalesce(views, 0)::DOUBLE AS metric_value
FROM grid LEFT JOIN hours USING (bucket_start)
