SELECT (row_number() OVER (ORDER BY sum(event_count) DESC, region))::INT AS position,
       region AS group_key, sum(event_count)::DOUBLE AS metric_value
FROM current_metrics
WHERE window_start BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
GROUP BY region
QUALIFY position <= 10
