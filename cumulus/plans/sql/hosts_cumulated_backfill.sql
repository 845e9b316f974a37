-- Every daily hosts snapshot of the quarter.
WITH hd AS (SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS day FROM web_events WHERE host IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS x)
SELECT h.host_name, list(h.day ORDER BY h.day) AS host_activity_datelist, c.x AS check_current_date
FROM cal c JOIN hd h ON h.day <= c.x GROUP BY h.host_name, c.x
