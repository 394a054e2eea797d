SELECT (updated_at AT TIME ZONE 'UTC')::DATE AS segment_date,
       count(*) AS rows_before,
       min(window_start) AS first_window,
       max(window_start) AS last_window,
       segment_date <= DATE '2026-07-01' AS dropped,
       if(dropped, 0, rows_before) AS rows_after
FROM metrics_log
GROUP BY segment_date
