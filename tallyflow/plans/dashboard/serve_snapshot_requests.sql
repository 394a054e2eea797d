WITH shown AS (
    SELECT request_id, log.*
    FROM dashboard_requests
    JOIN (SELECT * REPLACE (coalesce(region, 'unknown') AS region) FROM metrics_log) AS log
      ON updated_at <= requested_at AND window_start >= requested_at - INTERVAL 10 MINUTE
    WHERE endpoint = 'snapshot'
    QUALIFY row_number() OVER (PARTITION BY request_id, log.event_type, log.region, window_start
                               ORDER BY updated_at DESC, doc_id DESC) = 1
), listed AS (
    SELECT request_id, event_type, sum(event_count)::BIGINT AS total_count
    FROM shown
    GROUP BY request_id, event_type
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, event_type) <= 10
)
SELECT request_id, event_type,
       (row_number() OVER (PARTITION BY request_id, event_type
                           ORDER BY window_start DESC, region))::INT AS position,
       total_count, region, window_start, event_count, avg_duration_ms, purchase_total_usd,
       avg_amount_usd, severity_info, severity_warning, severity_error, severity_critical
FROM shown JOIN listed USING (request_id, event_type)
QUALIFY position <= 5
