-- Active hosts per week and how many of them are active in the next week.
WITH w AS (SELECT DISTINCT host, CAST(date_trunc('week', event_time) AS DATE) AS week_start
           FROM web_events WHERE host IS NOT NULL),
r AS (SELECT a.week_start, count(*) AS n, count(b.host) AS again
      FROM w a LEFT JOIN w b ON b.host = a.host AND b.week_start = a.week_start + 7
      GROUP BY a.week_start)
SELECT week_start, CAST(n AS BIGINT) AS n_active,
       CASE WHEN week_start + 7 <= DATE '2023-03-31' THEN CAST(again AS BIGINT) END AS n_retained,
       CASE WHEN week_start + 7 <= DATE '2023-03-31' THEN again / n END AS retention
FROM r
