WITH letters AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body
    FROM dead_letters
), read AS (
    SELECT *, body ->> 'event_type' AS claimed,
           EXISTS (SELECT 1 FROM json_each(body) WHERE key <> 'ingest_ts' AND type <> 'NULL')
               AS has_content
    FROM letters
)
SELECT (queued_at AT TIME ZONE 'UTC')::DATE AS queued_date,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN NOT has_content THEN 'nothing_parsed'
            WHEN claimed IS NULL THEN 'missing_event_type'
            WHEN claimed NOT IN ('pageview', 'purchase', 'system_error') THEN 'unknown_event_type'
            ELSE 'bad_timestamp' END AS cause,
       coalesce(claimed, '(none)') AS claimed_type,
       count(*) AS letter_count,
       count(DISTINCT payload) AS distinct_payloads,
       min(letter_id) AS example_letter_id
FROM read
GROUP BY ALL
