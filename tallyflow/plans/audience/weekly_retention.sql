WITH members AS (
    SELECT *, date_trunc('week', min(event_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM user_records
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       active_users / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
