WITH marked AS (
    SELECT record_id, ingest_ts,
           row_number() OVER (
               PARTITION BY event_type, event_ts, user_id, session_id, page, duration_ms, item_id,
                            amount_usd, region, service, error_code, message, severity
               ORDER BY ingest_ts, record_id) = 1 AS is_kept
    FROM stored_events
)
SELECT (ingest_ts AT TIME ZONE 'UTC')::DATE AS ingest_date,
       count(*) AS rows_before,
       count(*) - count(DISTINCT record_id) AS replayed_rows,
       count(DISTINCT record_id) - count(*) FILTER (is_kept) AS resent_records,
       count(*) FILTER (is_kept) AS rows_after
FROM marked
GROUP BY ALL
