WITH counted AS (
    SELECT * FROM accepted_messages
    WHERE time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC')
          BETWEEN '2026-09-29 00:00:00Z' AND '2026-09-30 00:00:00Z'
), hours AS (
    SELECT panel, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS bucket_start, count(*) AS events
    FROM (SELECT *, unnest(['events', 'pageviews']) AS panel FROM counted)
    WHERE panel = 'events' OR event_type = 'pageview'
    GROUP BY ALL
), grid AS (
    SELECT panel,
           unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR))
               AS bucket_start
    FROM hours
    GROUP BY panel
)
SELECT panel, (row_number() OVER (PARTITION BY panel ORDER BY bucket_start))::INT AS position,
       bucket_start, NULL::VARCHAR AS region, coalesce(events, 0) AS event_count
FROM grid LEFT JOIN hours USING (panel, bucket_start)
UNION ALL
SELECT 'regions', (row_number() OVER (ORDER BY count(*) DESC, region_key))::INT AS position,
       NULL, region_key, count(*)
FROM counted
GROUP BY region_key
QUALIFY position <= 10
