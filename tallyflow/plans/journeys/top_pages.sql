SELECT (row_number() OVER (ORDER BY count(*) DESC, page))::INT AS position,
       page,
       count(*) AS view_count,
       count(DISTINCT user_id) AS user_count,
       avg(duration_ms) AS avg_duration_ms,
       count(*) / sum(count(*)) OVER () AS view_share
FROM accepted_records
WHERE event_type = 'pageview' AND page IS NOT NULL
GROUP BY page
QUALIFY position <= 10
