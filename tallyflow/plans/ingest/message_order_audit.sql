WITH owned AS (
    SELECT *, if(event_type = 'system_error', 'service', 'user') AS owner_kind,
           if(event_type = 'system_error', service, user_id) AS owner_id
    FROM accepted_messages
), compared AS (
    SELECT *, max(epoch_us(event_ts)) OVER (
                  PARTITION BY owner_kind, owner_id, topic_partition ORDER BY topic_offset
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) - epoch_us(event_ts) AS setback
    FROM owned
    WHERE owner_id IS NOT NULL
)
SELECT owner_kind, owner_id,
       count(*) AS message_count,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(owner_id)) AS miskeyed_count,
       count(DISTINCT topic_partition) AS partition_count,
       count(*) FILTER (setback > 0) AS out_of_order_count,
       coalesce(max(setback) FILTER (setback > 0), 0) // 1000 AS max_setback_ms
FROM compared
GROUP BY ALL
