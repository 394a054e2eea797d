SELECT * EXCLUDE (doc_id)
FROM current_metrics
WHERE event_type = 'purchase' AND region = 'us-east'
  AND window_start BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
