WITH repaired AS (
    SELECT * REPLACE (
               lower(trim(event_type, ' ')) AS event_type,
               coalesce(event_ts, ingest_ts) AS event_ts),
           event_ts IS NULL AS retimed
    FROM refused_messages
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY message_id) = 1
), counted AS (
    FROM accepted_messages
    UNION ALL BY NAME
    FROM repaired WHERE event_type IN ('pageview', 'purchase', 'system_error')
)
SELECT event_type,
       coalesce(if(event_type = 'system_error', service, region), 'unknown') AS region,
       time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
       count(*) AS event_count,
       avg(duration_ms) FILTER (event_type = 'pageview') AS avg_duration_ms,
       sum(amount_usd) FILTER (event_type = 'purchase') AS purchase_total_usd,
       avg(amount_usd) FILTER (event_type = 'purchase') AS avg_amount_usd,
       count(*) FILTER (event_type = 'system_error' AND severity = 'info') AS severity_info,
       count(*) FILTER (event_type = 'system_error' AND severity = 'warning') AS severity_warning,
       count(*) FILTER (event_type = 'system_error' AND severity = 'error') AS severity_error,
       count(*) FILTER (event_type = 'system_error' AND severity = 'critical') AS severity_critical,
       count(retimed) AS recovered_count,
       count(*) FILTER (retimed) AS retimed_count
FROM counted
GROUP BY ALL
