SELECT unnest(['table', 'log']) AS sink, * EXCLUDE (width_minutes)
FROM message_metrics
WHERE width_minutes = 5
