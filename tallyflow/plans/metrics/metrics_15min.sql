SELECT * EXCLUDE (width_minutes) FROM record_metrics WHERE width_minutes = 15
