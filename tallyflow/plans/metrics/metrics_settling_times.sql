WITH windows AS (
    SELECT (window_start AT TIME ZONE 'UTC')::DATE AS window_date, event_type,
           greatest(max(epoch_us(updated_at) - epoch_us(window_end)), 0) // 1000 AS delay
    FROM metrics_log
    GROUP BY event_type, coalesce(region, 'unknown'), window_start
), days AS (
    SELECT window_date, event_type, count(*) AS n, count(*) FILTER (delay > 600000) AS slow_count,
           list_sort(list(delay)) AS delays
    FROM windows
    GROUP BY ALL
)
SELECT window_date, event_type, n AS window_count, slow_count,
       delays[n * 50 // 100 + 1] AS p50_ms,
       delays[n * 95 // 100 + 1] AS p95_ms,
       delays[n * 99 // 100 + 1] AS p99_ms,
       delays[n] AS max_ms,
       p99_ms <= 600000 AS within_limit
FROM days
