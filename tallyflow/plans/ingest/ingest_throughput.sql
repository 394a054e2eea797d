SELECT time_bucket(INTERVAL 10 SECOND, ingest_ts, 'UTC') AS interval_start,
       count(*) AS message_count,
       count(*) / 10 AS events_per_sec,
       coalesce(sum(octet_length(msg_value)), 0) / 1024 / 10 AS kb_per_sec
FROM topic_messages
GROUP BY ALL
