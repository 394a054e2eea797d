SELECT message_id, event_type, event_ts, region_key, user_id, session_id, page, duration_ms,
       item_id, amount_usd, error_code, severity
FROM accepted_messages
