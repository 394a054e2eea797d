WITH listing AS (
    SELECT user_id, session_id, min(event_ts) AS entered_at
    FROM user_records
    WHERE event_type = 'pageview' AND page = '/products' AND session_id IS NOT NULL GROUP BY ALL
), cart AS (
    SELECT user_id, session_id, min(event_ts) AS cart_at
    FROM user_records JOIN listing USING (user_id, session_id)
    WHERE event_type = 'pageview' AND page = '/cart' AND event_ts > entered_at GROUP BY ALL
), checkout AS (
    SELECT user_id, session_id, min(event_ts) AS checkout_at
    FROM user_records JOIN cart USING (user_id, session_id)
    WHERE event_type = 'pageview' AND page = '/checkout' AND event_ts > cart_at GROUP BY ALL
), bought AS (
    SELECT user_id, session_id, min(event_ts) AS purchased_at
    FROM user_records JOIN checkout USING (user_id, session_id)
    WHERE event_type = 'purchase' AND event_ts > checkout_at GROUP BY ALL
), walked AS (
    SELECT *
    FROM listing
    LEFT JOIN cart USING (user_id, session_id)
    LEFT JOIN checkout USING (user_id, session_id)
    LEFT JOIN bought USING (user_id, session_id)
)
SELECT (entered_at AT TIME ZONE 'UTC')::DATE AS entry_date,
       count(*) AS entered,
       count(cart_at) AS reached_cart,
       count(checkout_at) AS reached_checkout,
       count(purchased_at) AS purchased,
       list_sort(list((epoch_us(purchased_at) - epoch_us(entered_at)) // 1000)
                 FILTER (purchased_at IS NOT NULL))[purchased // 2 + 1] AS median_convert_ms
FROM walked
GROUP BY entry_date
