SELECT page, n AS view_count,
       durations[n * 50 // 100 + 1] AS p50_ms,
       durations[n * 95 // 100 + 1] AS p95_ms,
       durations[n * 99 // 100 + 1] AS p99_ms,
       p99_ms <= 300000 AS within_limit
FROM (SELECT page, count(*) AS n, list_sort(list(duration_ms)) AS durations
      FROM accepted_records
      WHERE event_type = 'pageview' AND page IS NOT NULL AND duration_ms IS NOT NULL
      GROUP BY ALL)
