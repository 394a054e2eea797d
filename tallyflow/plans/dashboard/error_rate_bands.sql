SELECT window_start,
       sum(event_count)::BIGINT AS total_count,
       sum(if(event_type = 'system_error', event_count, 0))::BIGINT AS error_count,
       if(total_count > 0, round_even(10000 * error_count / total_count, 0) / 100, 0) AS error_rate,
       least(greatest(error_rate, 0), 20) AS gauge,
       CASE WHEN gauge < 5 THEN 'ok' WHEN gauge < 10 THEN 'warning' ELSE 'critical' END AS band
FROM current_metrics
GROUP BY window_start
