-- The valid stored events, with their date and the region they are counted under.
SELECT *,
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       coalesce(if(event_type = 'system_error', service, region), 'unknown') AS region_key
FROM stored_events
WHERE event_type IN ('pageview', 'purchase', 'system_error') AND event_ts IS NOT NULL
