-- Per host as of 2023-03-31: last active day, days since, active days in 7 and 28 days.
WITH hd AS (SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS day FROM web_events WHERE host IS NOT NULL)
SELECT host_name, max(day) AS last_active_date,
       CAST(DATE '2023-03-31' - max(day) AS INTEGER) AS days_since_active,
       CAST(count(*) FILTER (WHERE day > DATE '2023-03-31' - 7) AS INTEGER) AS active_days_7,
       CAST(count(*) FILTER (WHERE day > DATE '2023-03-31' - 28) AS INTEGER) AS active_days_28
FROM hd WHERE day <= DATE '2023-03-31' GROUP BY host_name
