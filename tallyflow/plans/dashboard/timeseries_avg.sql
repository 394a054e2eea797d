SELECT metric, event_type, region,
       time_bucket(INTERVAL 24 HOUR, window_start, 'UTC') AS bucket_start,
       count(*) AS window_count,
       avg(value) AS mean_value,
       sum(value * event_count) / nullif(sum(event_count), 0) AS weighted_value
FROM (SELECT *, unnest(['avg_duration_ms', 'avg_amount_usd']) AS metric,
             unnest([avg_duration_ms, avg_amount_usd]) AS value
      FROM current_metrics)
WHERE value IS NOT NULL
GROUP BY ALL
