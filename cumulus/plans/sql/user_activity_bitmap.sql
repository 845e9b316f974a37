-- Per user, the last 31 days as bits, 2023-03-31 highest, with its binary text.
WITH ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
b AS (
  SELECT user_id, CAST(coalesce(sum(CAST(pow(2, 31 - (DATE '2023-03-31' - day)) AS BIGINT))
           FILTER (WHERE DATE '2023-03-31' - day BETWEEN 0 AND 30), 0) AS BIGINT) AS activity_bitmap
  FROM ud WHERE day <= DATE '2023-03-31' GROUP BY user_id)
SELECT user_id, activity_bitmap, lpad(bin(activity_bitmap), 32, '0') AS activity_bits FROM b
