SELECT event_type, region_key AS region, window_start,
       count(*) FILTER (ingest_ts < window_start + INTERVAL 5 MINUTE) AS on_time_count,
       count(*) FILTER (ingest_ts >= window_start + INTERVAL 5 MINUTE) AS late_count,
       count(*) AS event_count,
       max(ingest_ts) AS last_ingest_ts
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start
      FROM accepted_messages)
GROUP BY ALL
