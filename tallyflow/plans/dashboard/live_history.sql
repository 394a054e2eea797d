WITH kept AS (
    SELECT * FROM classified_frames
    WHERE kind = 'snapshot'
    QUALIFY row_number() OVER (
        PARTITION BY connection_id ORDER BY received_at DESC, frame_id DESC) <= 60
)
SELECT connection_id,
       (row_number() OVER (PARTITION BY connection_id ORDER BY received_at, frame_id))::INT
           AS position,
       frame_id,
       body ->> 'ts' AS ts_text,
       coalesce((body ->> '$.event_type_counts.pageview')::DOUBLE, 0) AS pageview,
       coalesce((body ->> '$.event_type_counts.purchase')::DOUBLE, 0) AS purchase,
       coalesce((body ->> '$.event_type_counts.system_error')::DOUBLE, 0) AS system_error,
       coalesce(list_sum((body ->> '$.event_type_counts.*')::DOUBLE[]), 0) AS total,
       (body ->> 'purchase_total_usd')::DOUBLE AS purchase_usd,
       (body ->> 'error_rate')::DOUBLE AS error_rate,
       least(greatest(coalesce(error_rate, 0), 0), 20) AS gauge,
       CASE WHEN gauge < 5 THEN 'ok' WHEN gauge < 10 THEN 'warning' ELSE 'critical' END AS band
FROM kept
