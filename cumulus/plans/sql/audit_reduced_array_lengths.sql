-- Rows per month and hit array length, and those with another visitors length.
WITH met AS (
  SELECT host AS host_name, CAST(event_time AS DATE) AS activity_date, CAST(count(*) AS BIGINT) AS hits,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_visitors
  FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2),
hm AS (SELECT DISTINCT host_name, CAST(date_trunc('month', activity_date) AS DATE) AS month_start FROM met),
slots AS (
  SELECT host_name, month_start,
         CAST(unnest(generate_series(month_start, least(last_day(month_start), DATE '2023-03-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM hm),
red AS (
  SELECT s.host_name, s.month_start,
         list(coalesce(m.hits, 0) ORDER BY s.day) AS hit_array,
         list(coalesce(m.unique_visitors, 0) ORDER BY s.day) AS unique_visitors_array
  FROM slots s LEFT JOIN met m ON m.host_name = s.host_name AND m.activity_date = s.day
  GROUP BY s.host_name, s.month_start)
SELECT month_start, CAST(len(hit_array) AS INTEGER) AS array_length, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE len(unique_visitors_array) <> len(hit_array)) AS BIGINT) AS n_mismatched
FROM red GROUP BY 1, 2
