WITH rules (event_type, field_name) AS (
    SELECT 'pageview', unnest(['user_id', 'session_id', 'page', 'duration_ms'])
    UNION ALL
    SELECT 'purchase', unnest(['user_id', 'session_id', 'item_id', 'amount_usd', 'region'])
    UNION ALL
    SELECT 'system_error', unnest(['service', 'error_code', 'message', 'severity'])
), verdicts AS (
    SELECT event_type,
           MAP {
               'user_id': starts_with(user_id, 'u-'),
               'session_id': starts_with(session_id, 's-'),
               'page': starts_with(page, '/'),
               'duration_ms': duration_ms BETWEEN 0 AND 300000,
               'item_id': regexp_full_match(item_id, 'item-[0-9]+'),
               'amount_usd': amount_usd BETWEEN 0.01 AND 9999.99,
               'region': region IN ('us-east', 'us-west', 'eu-west', 'ap-south'),
               'service': service IN ('api-gateway', 'payment-svc', 'auth-svc', 'search-svc'),
               'error_code': error_code BETWEEN 400 AND 599,
               'message': length(message) >= 0,
               'severity': severity IN ('info', 'warning', 'error', 'critical')
           } AS holds
    FROM accepted_records
)
SELECT event_type, field_name,
       count(holds) AS checked_rows,
       count(holds) FILTER (holds[field_name] IS NULL) AS missing_rows,
       count(holds) FILTER (NOT holds[field_name]) AS violating_rows
FROM rules LEFT JOIN verdicts USING (event_type)
GROUP BY ALL
