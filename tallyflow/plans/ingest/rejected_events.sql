SELECT message_id, reject_reason, event_type, timestamp_text, ingest_ts FROM refused_messages
