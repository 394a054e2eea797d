SELECT message_id, reject_reason, msg_value AS raw, ingest_ts FROM refused_messages
