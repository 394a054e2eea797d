WITH product_views AS (
    SELECT user_id, event_ts, arg_max(page, record_id) AS page
    FROM user_records
    WHERE event_type = 'pageview' AND starts_with(page, '/products/') AND length(page) > 10
    GROUP BY ALL
)
SELECT DISTINCT record_id, p.user_id, p.event_ts, amount_usd,
       if(v.event_ts >= p.event_ts - INTERVAL 24 HOUR, v.page, NULL) AS product_page,
       if(v.event_ts >= p.event_ts - INTERVAL 24 HOUR, v.event_ts, NULL) AS viewed_at
FROM accepted_records AS p
ASOF LEFT JOIN product_views AS v ON p.user_id = v.user_id AND p.event_ts >= v.event_ts
WHERE event_type = 'purchase'
