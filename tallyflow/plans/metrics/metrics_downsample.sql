SELECT width_minutes, event_type, region,
       wide_start AS window_start,
       wide_start + to_minutes(width_minutes) AS window_end,
       sum(event_count)::BIGINT AS event_count,
       sum(avg_duration_ms * event_count)
           / nullif(sum(event_count) FILTER (avg_duration_ms IS NOT NULL), 0) AS avg_duration_ms,
       sum(purchase_total_usd) AS purchase_total_usd,
       sum(avg_amount_usd * event_count)
           / nullif(sum(event_count) FILTER (avg_amount_usd IS NOT NULL), 0) AS avg_amount_usd,
       sum(severity_info)::BIGINT AS severity_info,
       sum(severity_warning)::BIGINT AS severity_warning,
       sum(severity_error)::BIGINT AS severity_error,
       sum(severity_critical)::BIGINT AS severity_critical
FROM (SELECT *, time_bucket(to_minutes(width_minutes), window_start, 'UTC') AS wide_start
      FROM (SELECT *, unnest([15, 60, 1440]) AS width_minutes FROM metrics_store))
GROUP BY width_minutes, event_type, region, wide_start
