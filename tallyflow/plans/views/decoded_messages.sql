-- Every message with its typed event fields and its event time.
SELECT *,
       body ->> 'event_type' AS event_type,
       body ->> 'timestamp' AS timestamp_text,
       body ->> 'user_id' AS user_id,
       body ->> 'session_id' AS session_id,
       body ->> 'page' AS page,
       CASE WHEN json_type(body, 'duration_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'duration_ms' AS INT) END AS duration_ms,
       body ->> 'item_id' AS item_id,
       CASE WHEN json_type(body, 'amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'amount_usd' AS DOUBLE) END AS amount_usd,
       body ->> 'region' AS region,
       body ->> 'service' AS service,
       CASE WHEN json_type(body, 'error_code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'error_code' AS INT) END AS error_code,
       body ->> 'message' AS message,
       body ->> 'severity' AS severity,
       CASE WHEN regexp_full_match(
                timestamp_text,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(
                timestamp_text || if(regexp_matches(timestamp_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                AS TIMESTAMPTZ) END AS event_ts
FROM json_messages
