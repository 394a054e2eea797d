SELECT * EXCLUDE (width_minutes) FROM message_metrics WHERE width_minutes = 15
