WITH headlines AS (
    SELECT *,
           coalesce([line FOR line IN string_split(message, chr(10))
                     IF regexp_matches(line, '[^ \t\r]')][1], '') AS headline
    FROM accepted_records
    WHERE event_type = 'system_error'
)
SELECT region_key AS service,
       trim(regexp_replace(regexp_replace(lower(headline), '[0-9]+', '#', 'g'),
                           '[ \t\r]+', ' ', 'g'), ' ') AS signature,
       count(*) AS error_count,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(DISTINCT error_code) AS code_count,
       min(event_ts) AS first_seen,
       max(event_ts) AS last_seen
FROM headlines
GROUP BY ALL
