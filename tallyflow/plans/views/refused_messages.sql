-- The invalid messages, with the first reason that applies.
SELECT *,
       CASE WHEN body IS NULL THEN 'malformed_json'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN event_type NOT IN ('pageview', 'purchase', 'system_error')
                THEN 'unknown_event_type'
            WHEN event_ts IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM decoded_messages
WHERE reject_reason IS NOT NULL
