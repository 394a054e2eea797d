WITH computed AS (SELECT * EXCLUDE (width_minutes) FROM record_metrics WHERE width_minutes = 5)
SELECT *, 'backfill' AS origin FROM computed
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'store' AS origin
FROM metrics_store ANTI JOIN computed USING (event_type, region, window_start)
