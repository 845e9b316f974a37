-- Per host and ISO weekday: hits (0 when none) and the weekday's share of the host's hits.
WITH h AS (SELECT host AS host_name, isodow(CAST(event_time AS DATE)) AS weekday
           FROM web_events WHERE host IS NOT NULL),
hosts AS (SELECT host_name, count(*) AS total FROM h GROUP BY host_name),
days AS (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS weekday),
c AS (SELECT host_name, weekday, count(*) AS hits FROM h GROUP BY ALL)
SELECT x.host_name, d.weekday, CAST(coalesce(c.hits, 0) AS BIGINT) AS hits,
       coalesce(c.hits, 0) / x.total AS share
FROM hosts x CROSS JOIN days d LEFT JOIN c ON c.host_name = x.host_name AND c.weekday = d.weekday
