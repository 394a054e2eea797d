-- The valid messages, with the region they are counted under.
SELECT *, coalesce(if(event_type = 'system_error', service, region), 'unknown') AS region_key
FROM decoded_messages
WHERE event_type IN ('pageview', 'purchase', 'system_error') AND event_ts IS NOT NULL
