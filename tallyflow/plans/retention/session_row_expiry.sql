SELECT user_id,
       count(*) FILTER (survives) AS kept_sessions,
       count(*) FILTER (NOT survives) AS expired_sessions,
       min(written_at) FILTER (survives) + to_seconds(7776000) AS next_expiry
FROM (SELECT *, written_at > TIMESTAMPTZ '2026-07-02 00:00:00Z' AS survives FROM session_store)
GROUP BY ALL
