WITH kept AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, window_start, 'UTC') AS bucket_start
    FROM current_metrics
    WHERE window_start BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
), grid AS (
    SELECT event_type, region,
           unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR))
               AS bucket_start
    FROM kept
    GROUP BY event_type, region
)
SELECT event_type, region, bucket_start,
       coalesce(sum(event_count), 0)::BIGINT AS event_count,
       coalesce(sum(purchase_total_usd), 0) AS purchase_total_usd
FROM grid LEFT JOIN kept USING (event_type, region, bucket_start)
GROUP BY ALL
