WITH recent AS (
    SELECT * FROM current_metrics WHERE window_start >= TIMESTAMPTZ '2026-09-29 23:50:00Z'
), listed AS (
    SELECT event_type, sum(event_count)::BIGINT AS total_count
    FROM recent
    GROUP BY ALL
    ORDER BY count(*) DESC, event_type
    LIMIT 10
)
SELECT event_type,
       (row_number() OVER (PARTITION BY event_type ORDER BY window_start DESC, region))::INT
           AS position,
       total_count, region, window_start, event_count, avg_duration_ms, purchase_total_usd,
       avg_amount_usd, severity_info, severity_warning, severity_error, severity_critical
FROM recent JOIN listed USING (event_type)
QUALIFY position <= 5
