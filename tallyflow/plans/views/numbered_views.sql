-- The page views of sessions, each record once, numbered in the order of viewing.
SELECT *,
       row_number() OVER viewing AS place,
       lead(page) OVER viewing AS next_page,
       lead(event_ts) OVER viewing AS next_ts
FROM (SELECT DISTINCT record_id, user_id, session_id, event_ts, page
      FROM user_records
      WHERE event_type = 'pageview' AND page IS NOT NULL AND session_id IS NOT NULL)
WINDOW viewing AS (PARTITION BY user_id, session_id ORDER BY event_ts, record_id)
