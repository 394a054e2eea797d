SELECT event_type, region,
       lag(window_start) OVER (PARTITION BY event_type, region ORDER BY window_start)
           + INTERVAL 5 MINUTE AS gap_start,
       window_start AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 AS missing_windows
FROM current_metrics
QUALIFY gap_start < gap_end
