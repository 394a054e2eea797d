WITH hours AS (
    SELECT region_key AS service, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start,
           count(*) AS errors
    FROM accepted_records
    WHERE event_type = 'system_error'
    GROUP BY ALL
)
SELECT own.service, own.hour_start, own.errors AS error_count,
       avg(coalesce(past.errors, 0)) AS baseline_mean,
       stddev_pop(coalesce(past.errors, 0)) AS baseline_stddev,
       own.errors >= 5 AND own.errors > round(baseline_mean + 3 * baseline_stddev, 9) AS is_spike
FROM (SELECT *, unnest(generate_series(1, 24)) AS back FROM hours) AS own
LEFT JOIN hours AS past
       ON past.service = own.service AND past.hour_start = own.hour_start - to_hours(back)
GROUP BY own.service, own.hour_start, own.errors
