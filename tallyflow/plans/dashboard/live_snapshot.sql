WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY window_start DESC, region) AS age
    FROM current_metrics
    WHERE window_start >= TIMESTAMPTZ '2026-09-29 23:50:00Z'
)
SELECT TIMESTAMPTZ '2026-09-30 00:00:00Z' AS ts,
       coalesce(sum(event_count) FILTER (event_type = 'pageview'), 0)::BIGINT AS pageview,
       coalesce(sum(event_count) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase,
       coalesce(sum(event_count) FILTER (event_type = 'system_error'), 0)::BIGINT AS system_error,
       coalesce(sum(event_count), 0)::BIGINT AS total,
       round(coalesce(sum(purchase_total_usd) FILTER (event_type = 'purchase' AND age <= 5), 0), 2)
           AS purchase_usd,
       if(total > 0, round_even(10000 * system_error / total, 0) / 100, 0) AS error_rate
FROM recent
