SELECT * FROM record_metrics WHERE width_minutes IN (1, 60)
