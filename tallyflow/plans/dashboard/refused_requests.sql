WITH sent AS (
    SELECT request_id, endpoint, row_limit,
           unnest(['endpoint', 'metric', 'granularity', 'dimension', 'lookback', 'row_limit'])
               AS parameter,
           unnest([endpoint, metric, granularity, dimension, lookback, row_limit::VARCHAR]) AS value
    FROM dashboard_requests
)
SELECT request_id, endpoint, parameter, value, 'not_allowed' AS reason
FROM sent
WHERE CASE parameter
    WHEN 'endpoint' THEN value NOT IN ('timeseries', 'top_n', 'snapshot', 'sessions', 'search')
    WHEN 'metric' THEN endpoint IN ('timeseries', 'top_n')
        AND value NOT IN ('event_count', 'purchase_total_usd', 'avg_duration_ms', 'avg_amount_usd')
    WHEN 'granularity' THEN endpoint = 'timeseries' AND value NOT IN ('5m', '15m', '1h', '1d')
    WHEN 'dimension' THEN endpoint = 'top_n' AND value NOT IN ('region', 'event_type')
    WHEN 'lookback' THEN endpoint = 'top_n' AND value NOT IN ('5m', '15m', '1h', '6h', '24h')
    ELSE endpoint IN ('top_n', 'search') AND row_limit NOT BETWEEN 1 AND 100 END
UNION ALL
SELECT request_id, endpoint, 'user_id', user_id, 'not_found'
FROM dashboard_requests ANTI JOIN session_store USING (user_id)
WHERE endpoint = 'sessions'
UNION ALL
SELECT request_id, endpoint, 'event_type', event_type, 'not_found'
FROM dashboard_requests
WHERE endpoint = 'timeseries' AND event_type <> ''
  AND event_type NOT IN (SELECT event_type FROM metrics_log)
UNION ALL
SELECT request_id, endpoint, 'region', region, 'not_found'
FROM dashboard_requests
WHERE endpoint = 'timeseries' AND region <> ''
  AND region NOT IN (SELECT coalesce(region, 'unknown') FROM metrics_log)
UNION ALL
SELECT request_id, endpoint, 'series', event_type || '/' || region, 'not_found'
FROM dashboard_requests ANTI JOIN current_metrics USING (event_type, region)
WHERE endpoint = 'timeseries' AND event_type <> '' AND region <> ''
  AND event_type IN (SELECT event_type FROM current_metrics)
  AND region IN (SELECT region FROM current_metrics)
UNION ALL
SELECT request_id, endpoint, 'search_text', search_text, 'matches_nothing'
FROM dashboard_requests
WHERE endpoint = 'search' AND NOT regexp_matches(coalesce(search_text, ''), '[\p{L}\p{Nd}]')
UNION ALL
SELECT request_id, endpoint, 'range',
       strftime(since, '%Y-%m-%dT%H:%M:%S.%g+00:00/')
           || strftime(until, '%Y-%m-%dT%H:%M:%S.%g+00:00'),
       'matches_nothing'
FROM (
    SELECT *, if(endpoint = 'timeseries', requested_at, NULL) AS default_end,
           coalesce(range_start, default_end - INTERVAL 24 HOUR) AS since,
           coalesce(range_end, default_end) AS until
    FROM dashboard_requests
)
WHERE endpoint IN ('timeseries', 'search') AND since > until
