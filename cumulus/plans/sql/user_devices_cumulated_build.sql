-- Per user, browser type -> ascending distinct active days.
WITH bd AS (
  SELECT DISTINCT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS day
  FROM web_events e JOIN devices d ON d.device_id = e.device_id
  WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL ),
per_browser AS (SELECT user_id, browser_type, list(day ORDER BY day) AS days FROM bd GROUP BY ALL)
SELECT user_id, map_from_entries(list({'k': browser_type, 'v': days})) AS device_activity_datelist FROM per_browser GROUP BY user_id
