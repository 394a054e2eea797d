WITH paced AS (
    SELECT *,
           (epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
               PARTITION BY connection_id, kind ORDER BY received_at)) // 1000 AS gap_ms
    FROM classified_frames
)
SELECT connection_id,
       count(*) FILTER (kind = 'snapshot') AS snapshot_count,
       count(*) FILTER (kind = 'ping') AS ping_count,
       count(*) FILTER (kind = 'broken') AS broken_count,
       count(*) FILTER (kind = 'snapshot' AND len(json_keys(body, 'event_type_counts')) = 0)
           AS empty_count,
       count(*) FILTER (kind = 'snapshot' AND gap_ms >= 1500) AS stall_count,
       max(gap_ms) FILTER (kind = 'snapshot') AS max_gap_ms
FROM paced
GROUP BY ALL
