SELECT current_metrics.* EXCLUDE (doc_id), doc_id, version_count
FROM current_metrics
JOIN (SELECT event_type, coalesce(region, 'unknown') AS region, window_start,
             count(*) AS version_count
      FROM metrics_log
      GROUP BY ALL) USING (event_type, region, window_start)
