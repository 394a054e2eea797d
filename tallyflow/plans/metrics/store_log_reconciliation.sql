SELECT event_type, region, window_start,
       CASE WHEN l.updated_at IS NULL THEN 'store_only'
            WHEN s.updated_at IS NULL THEN 'log_only'
            WHEN s.updated_at > l.updated_at THEN 'store_newer'
            WHEN s.updated_at < l.updated_at THEN 'log_newer'
            WHEN s.event_count <> l.event_count
              OR s.severity_info <> l.severity_info
              OR s.severity_warning <> l.severity_warning
              OR s.severity_error <> l.severity_error
              OR s.severity_critical <> l.severity_critical
              OR s.avg_duration_ms IS DISTINCT FROM l.avg_duration_ms
              OR s.purchase_total_usd IS DISTINCT FROM l.purchase_total_usd
              OR s.avg_amount_usd IS DISTINCT FROM l.avg_amount_usd THEN 'different' END AS status,
       s.event_count AS store_count,
       l.event_count AS log_count,
       s.updated_at AS store_updated_at,
       l.updated_at AS log_updated_at
FROM metrics_store AS s FULL JOIN current_metrics AS l USING (event_type, region, window_start)
WHERE status IS NOT NULL
