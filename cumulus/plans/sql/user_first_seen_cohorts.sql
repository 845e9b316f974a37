-- Users by first active day and how many return 1, 7 and 28 days later.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
r AS (
  SELECT f.first_day, f.user_id,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = f.user_id AND ud.day = f.first_day + 1) AS r1,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = f.user_id AND ud.day = f.first_day + 7) AS r7,
         EXISTS (SELECT 1 FROM ud WHERE ud.user_id = f.user_id AND ud.day = f.first_day + 28) AS r28
  FROM f)
SELECT first_day, CAST(count(*) AS BIGINT) AS cohort_size,
       CASE WHEN first_day + 1 <= DATE '2023-03-31' THEN CAST(count(*) FILTER (WHERE r1) AS BIGINT) END AS retained_d1,
       CASE WHEN first_day + 7 <= DATE '2023-03-31' THEN CAST(count(*) FILTER (WHERE r7) AS BIGINT) END AS retained_d7,
       CASE WHEN first_day + 28 <= DATE '2023-03-31' THEN CAST(count(*) FILTER (WHERE r28) AS BIGINT) END AS retained_d28
FROM r GROUP BY first_day
