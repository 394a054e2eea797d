WITH fates AS (
    SELECT updated_at, event_count, 'existing' AS fate FROM metrics_log
    UNION ALL
    SELECT updated_at, event_count,
           if(EXISTS (SELECT 1 FROM metrics_log AS logged
                      WHERE logged.event_type = stored.event_type
                        AND coalesce(logged.region, 'unknown') = stored.region
                        AND logged.window_start = stored.window_start
                        AND logged.updated_at = stored.updated_at), 'skipped', 'loaded')
    FROM metrics_store AS stored
)
SELECT (updated_at AT TIME ZONE 'UTC')::DATE AS segment_date,
       count(*) FILTER (fate = 'existing') AS existing_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate <> 'skipped') AS total_rows,
       sum(if(fate <> 'skipped', event_count, 0))::BIGINT AS total_event_count
FROM fates
GROUP BY ALL
