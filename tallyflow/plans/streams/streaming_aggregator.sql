SELECT * FROM message_metrics
