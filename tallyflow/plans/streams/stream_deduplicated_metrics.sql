SELECT event_type, region_key AS region,
       time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS event_count,
       avg(duration_ms) FILTER (event_type = 'pageview') AS avg_duration_ms,
       sum(amount_usd) FILTER (event_type = 'purchase') AS purchase_total_usd,
       avg(amount_usd) FILTER (event_type = 'purchase') AS avg_amount_usd,
       count(*) FILTER (event_type = 'system_error' AND severity = 'info') AS severity_info,
       count(*) FILTER (event_type = 'system_error' AND severity = 'warning') AS severity_warning,
       count(*) FILTER (event_type = 'system_error' AND severity = 'error') AS severity_error,
       count(*) FILTER (event_type = 'system_error' AND severity = 'critical') AS severity_critical
FROM (SELECT DISTINCT ON (msg_value) *
      FROM accepted_messages
      WHERE event_ts BETWEEN ingest_ts - INTERVAL 24 HOUR AND ingest_ts + INTERVAL 24 HOUR)
GROUP BY event_type, region_key, window_start
