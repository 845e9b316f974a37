-- DAU, WAU and MAU for every day of the quarter.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS x)
SELECT c.x AS activity_date,
       CAST(count(DISTINCT u.user_id) FILTER (WHERE u.day = c.x) AS BIGINT) AS dau,
       CAST(count(DISTINCT u.user_id) FILTER (WHERE u.day > c.x - 7) AS BIGINT) AS wau,
       CAST(count(DISTINCT u.user_id) AS BIGINT) AS mau
FROM cal c LEFT JOIN ud u ON u.day <= c.x AND u.day > c.x - 31
GROUP BY c.x
