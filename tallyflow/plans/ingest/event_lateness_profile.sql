WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts, 'UTC') AS ingest_hour, event_type,
           count(*) AS n,
           list_sort(list(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)::BIGINT))
               AS delays
    FROM accepted_messages
    GROUP BY ALL
)
SELECT ingest_hour, event_type, n AS message_count,
       len([delay FOR delay IN delays IF delay < 0]) AS early_count,
       len([delay FOR delay IN delays IF delay > 600000]) AS late_count,
       delays[n * 50 // 100 + 1] AS p50_delay_ms,
       delays[n * 95 // 100 + 1] AS p95_delay_ms,
       delays[n * 99 // 100 + 1] AS p99_delay_ms,
       delays[n] AS max_delay_ms
FROM hours
