SELECT message_id, event_type, timestamp_text, user_id, session_id, page, duration_ms, item_id,
       amount_usd, region, service, error_code, message, severity, ingest_ts, event_ts
FROM decoded_messages
