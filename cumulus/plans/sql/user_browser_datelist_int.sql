-- Per user and browser type, one 0/1 entry per day of the quarter.
WITH bd AS (
  SELECT DISTINCT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS day
  FROM web_events e JOIN devices d ON d.device_id = e.device_id
  WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
pairs AS (SELECT DISTINCT user_id, browser_type FROM bd)
SELECT p.user_id, p.browser_type,
       list(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END ORDER BY c.day) AS datelist_int
FROM pairs p CROSS JOIN cal c
LEFT JOIN bd b ON b.user_id = p.user_id AND b.browser_type = p.browser_type AND b.day = c.day
GROUP BY p.user_id, p.browser_type
