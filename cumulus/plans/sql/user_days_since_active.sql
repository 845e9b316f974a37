-- Recency per user as of 2023-03-31.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id, min(day) AS first_active_date, max(day) AS last_active_date,
       CAST(DATE '2023-03-31' - max(day) AS INTEGER) AS days_since_active,
       CAST(count(*) AS INTEGER) AS n_active_days
FROM ud WHERE day <= DATE '2023-03-31' GROUP BY user_id
