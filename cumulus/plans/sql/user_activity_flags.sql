-- Monthly, weekly and daily activity as of 2023-03-31.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id,
       bool_or(day >= DATE '2023-03-31' - 30) AS dim_monthly_active,
       bool_or(day >= DATE '2023-03-31' - 6) AS dim_weekly_active,
       bool_or(day = DATE '2023-03-31') AS dim_daily_active
FROM ud WHERE day <= DATE '2023-03-31' GROUP BY user_id
