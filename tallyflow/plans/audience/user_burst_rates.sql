WITH spans AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
    FROM (SELECT DISTINCT record_id, user_id, event_ts FROM user_records)
)
SELECT user_id, count(*) AS event_count, max(in_span) AS peak_count,
       first(event_ts ORDER BY in_span DESC, event_ts) AS peak_start
FROM spans
GROUP BY ALL
