-- Hits and distinct logged-in visitors per host and day.
WITH met AS (
  SELECT host AS host_name, CAST(event_time AS DATE) AS activity_date, CAST(count(*) AS BIGINT) AS hits,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_visitors
  FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2)
SELECT * FROM met
