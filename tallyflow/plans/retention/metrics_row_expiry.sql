SELECT * FROM metrics_store WHERE updated_at > TIMESTAMPTZ '2026-07-02 00:00:00Z'
