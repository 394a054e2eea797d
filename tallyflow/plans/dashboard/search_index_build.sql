SELECT event_date, word,
       count(DISTINCT record_id) AS event_count,
       count(*) AS occurrence_count,
       first(record_id ORDER BY event_ts DESC, record_id DESC) AS newest_record_id
FROM (SELECT event_date, event_ts, record_id, unnest(words) AS word FROM worded_records)
GROUP BY ALL
