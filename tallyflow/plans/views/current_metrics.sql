-- The newest version of each key of the log.
SELECT *
FROM (SELECT * REPLACE (coalesce(region, 'unknown') AS region) FROM metrics_log)
QUALIFY row_number() OVER (
    PARTITION BY event_type, region, window_start ORDER BY updated_at DESC, doc_id DESC) = 1
