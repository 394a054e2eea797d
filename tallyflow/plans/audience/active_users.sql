WITH days AS (
    SELECT DISTINCT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_date
    FROM user_records
)
SELECT dates.event_date,
       count(DISTINCT user_id) FILTER (days.event_date = dates.event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (days.event_date > dates.event_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (first_date = dates.event_date) AS new_users
FROM (SELECT DISTINCT event_date FROM days) AS dates
JOIN days ON days.event_date BETWEEN dates.event_date - 27 AND dates.event_date
GROUP BY ALL
