-- The 5- and 15-minute metrics of the valid messages.
SELECT width_minutes, event_type, region_key AS region,
       time_bucket(to_minutes(width_minutes), event_ts, 'UTC') AS window_start,
       window_start + to_minutes(width_minutes) AS window_end,
       count(*) AS event_count,
       avg(duration_ms) FILTER (event_type = 'pageview') AS avg_duration_ms,
       sum(amount_usd) FILTER (event_type = 'purchase') AS purchase_total_usd,
       avg(amount_usd) FILTER (event_type = 'purchase') AS avg_amount_usd,
       count(*) FILTER (event_type = 'system_error' AND severity = 'info') AS severity_info,
       count(*) FILTER (event_type = 'system_error' AND severity = 'warning') AS severity_warning,
       count(*) FILTER (event_type = 'system_error' AND severity = 'error') AS severity_error,
       count(*) FILTER (event_type = 'system_error' AND severity = 'critical') AS severity_critical
FROM (SELECT *, unnest([5, 15]) AS width_minutes FROM accepted_messages)
GROUP BY width_minutes, event_type, region_key, window_start
