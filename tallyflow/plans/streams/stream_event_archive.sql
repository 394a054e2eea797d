SELECT event_date, event_type,
       count(*) AS event_count,
       count(DISTINCT user_id) AS user_count,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts,
       count(*) FILTER ((ingest_ts AT TIME ZONE 'UTC')::DATE <> event_date) AS other_day_count
FROM (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM accepted_messages)
GROUP BY ALL
