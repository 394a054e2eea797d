SELECT (row_number() OVER (ORDER BY round(avg(avg_amount_usd), 4) DESC NULLS LAST, region))::INT
           AS position,
       region AS group_key, avg(avg_amount_usd) AS metric_value
FROM current_metrics
WHERE window_start BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
GROUP BY region
QUALIFY position <= 10
