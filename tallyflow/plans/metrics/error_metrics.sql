SELECT * EXCLUDE (width_minutes)
FROM record_metrics
WHERE width_minutes = 5 AND event_type = 'system_error'
