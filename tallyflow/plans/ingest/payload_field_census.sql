SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS message_count,
       min(ingest_ts) AS first_seen,
       max(ingest_ts) AS last_seen,
       field.key IN ('event_type', 'timestamp', 'user_id', 'session_id', 'page', 'duration_ms',
                     'item_id', 'amount_usd', 'region', 'service', 'error_code', 'message',
                     'severity') AS documented
FROM json_messages, LATERAL json_each(body) AS field
GROUP BY ALL
