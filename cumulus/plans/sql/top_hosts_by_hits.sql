-- The ten busiest hosts per month, ties kept.
WITH m AS (
  SELECT CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month_start, host AS host_name,
         CAST(count(*) AS BIGINT) AS hits
  FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY hits DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10
