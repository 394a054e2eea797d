WITH versions AS (
    SELECT *,
           row_number() OVER (own_key ORDER BY updated_at DESC, doc_id DESC) = 1 AS is_current,
           max(event_count) OVER own_key AS highest
    FROM metrics_log
    WINDOW own_key AS (PARTITION BY event_type, coalesce(region, 'unknown'), window_start)
)
SELECT (window_start AT TIME ZONE 'UTC')::DATE AS window_date, event_type,
       count(*) AS log_rows,
       count(*) FILTER (is_current) AS key_count,
       sum(event_count)::BIGINT AS all_versions_count,
       (sum(event_count) FILTER (is_current))::BIGINT AS current_count,
       all_versions_count / nullif(current_count, 0) AS overcount_factor,
       count(*) FILTER (is_current AND event_count < highest) AS shrunk_keys
FROM versions
GROUP BY window_date, event_type
