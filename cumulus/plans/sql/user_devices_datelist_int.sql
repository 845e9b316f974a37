-- Per user, one 0/1 entry per day of the quarter: active on any browser.
WITH bd AS (
  SELECT DISTINCT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS day
  FROM web_events e JOIN devices d ON d.device_id = e.device_id
  WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
users AS (SELECT DISTINCT user_id FROM bd),
act AS (SELECT DISTINCT user_id, day FROM bd)
SELECT u.user_id, list(CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END ORDER BY c.day) AS datelist_int
FROM users u CROSS JOIN cal c LEFT JOIN act a ON a.user_id = u.user_id AND a.day = c.day
GROUP BY u.user_id
