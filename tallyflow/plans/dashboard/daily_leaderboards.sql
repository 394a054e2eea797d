WITH by_dimension AS (
    SELECT *, (window_start AT TIME ZONE 'UTC')::DATE AS window_date,
           unnest(['region', 'event_type']) AS dimension, unnest([region, event_type]) AS group_key
    FROM current_metrics
), by_metric AS (
    SELECT *,
           unnest(['event_count', 'purchase_total_usd', 'avg_duration_ms', 'avg_amount_usd'])
               AS metric
    FROM by_dimension
), totals AS (
    SELECT window_date, dimension, metric, group_key,
           CASE metric WHEN 'event_count' THEN sum(event_count)
                       WHEN 'purchase_total_usd' THEN coalesce(sum(purchase_total_usd), 0)
                       WHEN 'avg_duration_ms' THEN avg(avg_duration_ms)
                       WHEN 'avg_amount_usd' THEN avg(avg_amount_usd) END AS metric_value
    FROM by_metric
    GROUP BY window_date, dimension, metric, group_key
)
SELECT window_date, dimension, metric,
       (row_number() OVER (
           PARTITION BY window_date, dimension, metric
           ORDER BY round(metric_value, 4) DESC NULLS LAST, group_key))::INT AS position,
       group_key, metric_value
FROM totals
QUALIFY position <= 10
