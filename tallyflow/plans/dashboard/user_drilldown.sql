SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY session_id) AS position,
       user_id, session_id, started_at, ended_at, page_count::BIGINT AS page_count,
       purchase_count::BIGINT AS purchase_count, total_duration_ms, total_spent_usd, last_page
FROM dashboard_requests JOIN session_store USING (user_id)
WHERE endpoint = 'sessions' AND written_at > requested_at - to_hours(90 * 24)
