WITH letters AS (
    SELECT min(letter_id) AS letter_id,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body
    FROM dead_letters
    GROUP BY payload
), timed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(
                     text,
                     '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                 THEN try_cast(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                               AS TIMESTAMPTZ) END
            FOR text IN [body ->> 'timestamp', body ->> 'ingest_ts']] AS times
    FROM letters
)
SELECT letter_id,
       lower(trim(body ->> 'event_type', ' ')) AS event_type,
       coalesce(times[1], times[2]) AS event_ts,
       if(times[1] IS NULL, 'ingest_ts', 'timestamp') AS time_source,
       if(event_type = 'system_error', body ->> 'service', body ->> 'user_id') AS msg_key,
       body ->> 'page' AS page,
       body ->> 'item_id' AS item_id,
       CASE WHEN json_type(body, 'amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'amount_usd' AS DOUBLE) END AS amount_usd
FROM timed
WHERE event_type IN ('pageview', 'purchase', 'system_error') AND event_ts IS NOT NULL
