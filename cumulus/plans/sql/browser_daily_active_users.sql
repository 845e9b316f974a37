-- Distinct users and devices per browser type and day.
SELECT CAST(e.event_time AS DATE) AS activity_date, d.browser_type,
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS n_users, CAST(count(DISTINCT e.device_id) AS BIGINT) AS n_devices
FROM web_events e JOIN devices d ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL
GROUP BY 1, 2
