WITH asked AS (
    SELECT request_id, requested_at,
           coalesce(metric, 'event_count') AS metric,
           coalesce(dimension, 'region') AS dimension,
           coalesce(row_limit, 10) AS row_limit,
           MAP {'5m': 5, '15m': 15, '1h': 60, '6h': 360, '24h': 1440}[coalesce(lookback, '1h')]
               AS minutes_back
    FROM dashboard_requests
    WHERE endpoint = 'top_n'
), totals AS (
    SELECT request_id, row_limit, if(dimension = 'region', region, event_type) AS group_key,
           CASE metric WHEN 'event_count' THEN sum(event_count)
                       WHEN 'purchase_total_usd' THEN coalesce(sum(purchase_total_usd), 0)
                       WHEN 'avg_duration_ms' THEN avg(avg_duration_ms)
                       WHEN 'avg_amount_usd' THEN avg(avg_amount_usd) END AS metric_value
    FROM asked JOIN current_metrics
      ON window_start BETWEEN requested_at - to_minutes(minutes_back) AND requested_at
    WHERE metric IN ('event_count', 'purchase_total_usd', 'avg_duration_ms', 'avg_amount_usd')
      AND dimension IN ('region', 'event_type')
      AND row_limit BETWEEN 1 AND 100
    GROUP BY request_id, row_limit, metric, group_key
)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY round(metric_value, 4) DESC NULLS LAST, group_key))::INT AS position,
       group_key, metric_value
FROM totals
QUALIFY position <= row_limit
