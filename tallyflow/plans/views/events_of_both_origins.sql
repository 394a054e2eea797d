-- The valid stored events, copies included, and the valid messages.
SELECT 'history' AS origin, record_id AS source_id, event_type, event_ts, user_id, session_id,
       page, duration_ms, item_id, amount_usd, region, region_key, message
FROM accepted_records
UNION ALL
SELECT 'stream', message_id, event_type, event_ts, user_id, session_id,
       page, duration_ms, item_id, amount_usd, region, region_key, message
FROM accepted_messages
