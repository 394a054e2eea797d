-- Every frame with its kind, and `body` set if its payload is a JSON object.
SELECT *,
       CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body,
       CASE WHEN (body ->> 'type') = 'ping' THEN 'ping'
            WHEN json_type(body, 'event_type_counts') = 'OBJECT' THEN 'snapshot'
            ELSE 'broken' END AS kind
FROM live_frames
