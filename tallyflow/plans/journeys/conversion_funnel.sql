WITH listing AS (
    SELECT user_id, min(event_ts) AS reached FROM user_records
    WHERE event_type = 'pageview' AND page = '/products' GROUP BY ALL
), cart AS (
    SELECT user_id, min(event_ts) AS reached FROM user_records JOIN listing USING (user_id)
    WHERE event_type = 'pageview' AND page = '/cart' AND event_ts > listing.reached GROUP BY ALL
), checkout AS (
    SELECT user_id, min(event_ts) AS reached FROM user_records JOIN cart USING (user_id)
    WHERE event_type = 'pageview' AND page = '/checkout' AND event_ts > cart.reached GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_id FROM user_records JOIN checkout USING (user_id)
    WHERE event_type = 'purchase' AND event_ts > checkout.reached
), steps (step, step_name, user_count) AS (
    SELECT 1, '/products', count(*) FROM listing
    UNION ALL SELECT 2, '/cart', count(*) FROM cart
    UNION ALL SELECT 3, '/checkout', count(*) FROM checkout
    UNION ALL SELECT 4, 'purchase', count(*) FROM bought
)
SELECT *,
       user_count / nullif(lag(user_count) OVER (ORDER BY step), 0) AS step_rate,
       user_count / nullif(first(user_count) OVER (ORDER BY step), 0) AS overall_rate
FROM steps
