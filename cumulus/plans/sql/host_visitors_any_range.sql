-- Distinct visitors of every host over the 7 and 28 days ending on each day, and to date.
WITH e AS (
  SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS day, user_id FROM web_events
  WHERE host IS NOT NULL AND event_time >= DATE '2023-01-01' AND event_time < DATE '2023-04-01'),
h AS (
  SELECT host_name, CAST(unnest(generate_series(min(day), DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE)
         AS last_day
  FROM e GROUP BY host_name)
SELECT h.host_name, h.last_day,
       count(DISTINCT user_id) FILTER (day > last_day - 7) AS visitors_7,
       count(DISTINCT user_id) FILTER (day > last_day - 28) AS visitors_28,
       count(DISTINCT user_id) AS visitors_to_date
FROM h JOIN e ON e.host_name = h.host_name AND e.day <= h.last_day
GROUP BY 1, 2
