WITH ticks AS (
    SELECT DISTINCT
           time_bucket(INTERVAL 1 MINUTE, updated_at + to_microseconds(59999999), 'UTC') AS ts
    FROM metrics_log
), shown AS (
    SELECT ts, metrics_log.* REPLACE (coalesce(region, 'unknown') AS region)
    FROM ticks JOIN metrics_log ON ts BETWEEN updated_at AND window_start + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY ts, event_type, coalesce(region, 'unknown'), window_start
        ORDER BY updated_at DESC, doc_id DESC) = 1
), recent AS (
    SELECT *,
           row_number() OVER (PARTITION BY ts, event_type ORDER BY window_start DESC, region) AS age
    FROM shown
)
SELECT ts,
       coalesce(sum(event_count) FILTER (event_type = 'pageview'), 0)::BIGINT AS pageview,
       coalesce(sum(event_count) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase,
       coalesce(sum(event_count) FILTER (event_type = 'system_error'), 0)::BIGINT AS system_error,
       coalesce(sum(event_count), 0)::BIGINT AS total,
       round(coalesce(sum(purchase_total_usd) FILTER (event_type = 'purchase' AND age <= 5), 0), 2)
           AS purchase_usd,
       if(total > 0, round_even(10000 * system_error / total, 0) / 100, 0) AS error_rate
FROM ticks LEFT JOIN recent USING (ts)
GROUP BY ts
