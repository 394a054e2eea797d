WITH listing AS (
    SELECT user_id, min(event_ts) AS products_at FROM accepted_messages
    WHERE event_type = 'pageview' AND page = '/products' AND user_id IS NOT NULL GROUP BY ALL
), cart AS (
    SELECT user_id, min(event_ts) AS cart_at FROM accepted_messages JOIN listing USING (user_id)
    WHERE event_type = 'pageview' AND page = '/cart' AND event_ts > products_at GROUP BY ALL
), checkout AS (
    SELECT user_id, min(event_ts) AS checkout_at FROM accepted_messages JOIN cart USING (user_id)
    WHERE event_type = 'pageview' AND page = '/checkout' AND event_ts > cart_at GROUP BY ALL
), bought AS (
    SELECT user_id, min(event_ts) AS purchased_at
    FROM accepted_messages JOIN checkout USING (user_id)
    WHERE event_type = 'purchase' AND event_ts > checkout_at GROUP BY ALL
)
SELECT user_id,
       list_count([products_at, cart_at, checkout_at, purchased_at])::INT AS furthest_step,
       products_at, cart_at, checkout_at, purchased_at
FROM listing
LEFT JOIN cart USING (user_id)
LEFT JOIN checkout USING (user_id)
LEFT JOIN bought USING (user_id)
