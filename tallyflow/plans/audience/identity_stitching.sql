WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, session_id FROM user_records WHERE starts_with(user_id, 'u-')
), links AS (
    SELECT DISTINCT a.user_id AS member, b.user_id AS linked
    FROM seen AS a JOIN seen AS b USING (session_id)
    WHERE starts_with(session_id, 's-')
), reach AS (
    SELECT user_id, user_id AS member FROM seen
    UNION
    SELECT user_id, linked FROM reach JOIN links USING (member)
)
SELECT user_id, min(member) AS visitor_id, count(DISTINCT member) AS visitor_size
FROM reach
GROUP BY ALL
