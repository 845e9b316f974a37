-- Per month: hosts, total hits and per-day hits over hosts.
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
  GROUP BY s.host_name, s.month_start),
per_day AS (
  SELECT month_start, i, sum(hit_array[i]) AS hits
  FROM (SELECT month_start, hit_array, unnest(range(1, len(hit_array) + 1)) AS i FROM red)
  GROUP BY month_start, i)
SELECT r.month_start, r.n_hosts, r.total_hits, d.daily_hits
FROM (SELECT month_start, CAST(count(*) AS BIGINT) AS n_hosts,
             CAST(sum(list_sum(hit_array)) AS BIGINT) AS total_hits FROM red GROUP BY month_start) r
JOIN (SELECT month_start, list(CAST(hits AS BIGINT) ORDER BY i) AS daily_hits FROM per_day GROUP BY month_start) d
USING (month_start)
