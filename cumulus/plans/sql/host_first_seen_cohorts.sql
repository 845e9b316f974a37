-- Hosts by first active day, and how many are active again 7 and 28 days later.
WITH hd AS (SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS day
            FROM web_events WHERE host IS NOT NULL),
f AS (SELECT host_name, min(day) AS first_day FROM hd GROUP BY host_name),
r AS (
  SELECT f.first_day, f.host_name,
         EXISTS (SELECT 1 FROM hd WHERE hd.host_name = f.host_name AND hd.day = f.first_day + 7) AS r7,
         EXISTS (SELECT 1 FROM hd WHERE hd.host_name = f.host_name AND hd.day = f.first_day + 28) AS r28
  FROM f)
SELECT first_day, CAST(count(*) AS BIGINT) AS cohort_size,
       CASE WHEN first_day + 7 <= DATE '2023-03-31' THEN CAST(count(*) FILTER (WHERE r7) AS BIGINT) END AS active_d7,
       CASE WHEN first_day + 28 <= DATE '2023-03-31' THEN CAST(count(*) FILTER (WHERE r28) AS BIGINT) END AS active_d28
FROM r GROUP BY first_day
