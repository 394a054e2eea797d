SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS total_count,
       count(*) FILTER (event_type = 'system_error') AS error_count,
       round_even(10000 * error_count / total_count, 0) / 100 AS error_rate,
       CASE WHEN error_rate < 5 THEN 'ok' WHEN error_rate < 10 THEN 'warning' ELSE 'critical' END
           AS band
FROM (SELECT event_type,
             time_bucket(INTERVAL 1 MINUTE, event_ts, 'UTC') - to_minutes(unnest(range(10)))
                 AS window_start
      FROM accepted_messages)
GROUP BY window_start
