WITH timely AS (
    SELECT * FROM accepted_messages
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
      AND event_ts BETWEEN ingest_ts - INTERVAL 24 HOUR AND ingest_ts + INTERVAL 24 HOUR
)
SELECT c.message_id, c.user_id, c.session_id, c.event_ts AS checkout_ts,
       count(p.message_id) AS purchase_count,
       min(p.event_ts) AS first_purchase_ts,
       coalesce(sum(p.amount_usd), 0) AS spent_usd,
       count(p.message_id) = 0 AS abandoned
FROM timely AS c
LEFT JOIN timely AS p
       ON p.event_type = 'purchase' AND p.user_id = c.user_id AND p.session_id = c.session_id
      AND p.event_ts > c.event_ts AND p.event_ts <= c.event_ts + INTERVAL 30 MINUTE
WHERE c.event_type = 'pageview' AND c.page = '/checkout'
GROUP BY ALL
