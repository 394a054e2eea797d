WITH steps AS (
    SELECT *,
           greatest(topic_offset - 1 - lag(topic_offset) OVER (
               PARTITION BY topic_partition ORDER BY topic_offset), 0) AS skipped,
           count(msg_key) OVER (PARTITION BY topic_partition, msg_key) AS key_count
    FROM topic_messages
)
SELECT topic_partition,
       count(*) AS message_count,
       min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset,
       sum(skipped)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gap_count,
       max(skipped) AS longest_gap,
       count(*) - count(msg_key) AS keyless_count,
       first(msg_key ORDER BY key_count DESC, msg_key) AS top_key,
       max(key_count) AS top_key_count
FROM steps
GROUP BY ALL
