SELECT * EXCLUDE (doc_id)
FROM (SELECT * FROM metrics_store UNION ALL BY NAME SELECT * FROM current_metrics)
QUALIFY row_number() OVER (
    PARTITION BY event_type, region, window_start
    ORDER BY updated_at DESC, doc_id DESC NULLS LAST) = 1
