-- Every user seen by a day, in one of five states, counted from a row per user and day.
WITH a AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS x),
s AS (
  SELECT c.x, u.first_day = c.x AS is_new, today.user_id IS NOT NULL AS today,
         yesterday.user_id IS NOT NULL AS yesterday
  FROM c JOIN u ON u.first_day <= c.x
  LEFT JOIN a AS today ON today.user_id = u.user_id AND today.day = c.x
  LEFT JOIN a AS yesterday ON yesterday.user_id = u.user_id AND yesterday.day = c.x - 1)
SELECT c.x AS activity_date,
       count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (today AND yesterday) AS n_retained,
       count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS n_resurrected,
       count(*) FILTER (yesterday AND NOT today) AS n_churned,
       count(*) FILTER (NOT today AND NOT yesterday) AS n_stale
FROM c LEFT JOIN s ON s.x = c.x GROUP BY 1
