-- Sessions per user and day of their first hit; 30 minutes without hits end a session.
WITH h AS (
  SELECT user_id, event_time,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
  FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id, CAST(event_time AS DATE) AS activity_date, CAST(count(*) AS BIGINT) AS n_sessions
FROM h WHERE before IS NULL OR event_time - before >= INTERVAL 30 MINUTE
GROUP BY ALL
