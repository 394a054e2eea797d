-- Every message, with `body` set if its value is one whole UTF-8 JSON object.
SELECT * EXCLUDE (text),
       CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
