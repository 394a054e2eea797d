WITH bought AS (
    SELECT user_id, event_ts, arg_max(region, record_id) AS region
    FROM user_records
    WHERE event_type = 'purchase' AND region IS NOT NULL
    GROUP BY ALL
)
SELECT event_date,
       coalesce(v.region, bought.region, 'unknown') AS region,
       CASE WHEN v.region IS NOT NULL THEN 'own'
            WHEN bought.region IS NOT NULL THEN 'purchase'
            ELSE 'none' END AS region_source,
       count(*) AS view_count,
       avg(duration_ms) AS avg_duration_ms
FROM accepted_records AS v
ASOF LEFT JOIN bought ON v.user_id = bought.user_id AND v.event_ts >= bought.event_ts
WHERE event_type = 'pageview'
GROUP BY ALL
