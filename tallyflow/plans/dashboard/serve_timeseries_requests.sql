WITH asked AS (
    SELECT request_id, event_type, region,
           coalesce(metric, 'event_count') AS metric,
           to_minutes(MAP {'5m': 5, '15m': 15, '1h': 60, '1d': 1440}[coalesce(granularity, '1h')])
               AS width,
           coalesce(range_start, requested_at - INTERVAL 24 HOUR) AS range_start,
           coalesce(range_end, requested_at) AS range_end
    FROM dashboard_requests
    WHERE endpoint = 'timeseries'
), buckets AS (
    SELECT request_id, metric, width, time_bucket(width, window_start, 'UTC') AS bucket_start,
           CASE metric WHEN 'event_count' THEN sum(event_count)
                       WHEN 'purchase_total_usd' THEN coalesce(sum(purchase_total_usd), 0)
                       WHEN 'avg_duration_ms' THEN avg(avg_duration_ms)
                       WHEN 'avg_amount_usd' THEN avg(avg_amount_usd) END AS metric_value
    FROM asked JOIN current_metrics AS m
      ON window_start BETWEEN range_start AND range_end
     AND coalesce(asked.event_type, '') IN ('', m.event_type)
     AND coalesce(asked.region, '') IN ('', m.region)
    WHERE width IS NOT NULL
    GROUP BY request_id, metric, width, bucket_start
    HAVING metric_value IS NOT NULL
), grid AS (
    SELECT request_id,
           unnest(generate_series(min(bucket_start), max(bucket_start), width)) AS bucket_start
    FROM buckets
    WHERE metric NOT LIKE 'avg%'
    GROUP BY request_id, width
)
SELECT request_id, bucket_start, coalesce(metric_value, 0) AS metric_value
FROM buckets FULL JOIN grid USING (request_id, bucket_start)
