-- Per event date: rows, distinct rows, anonymous, late and host-less hits.
SELECT CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (url, referrer, user_id, device_id, host, event_time, received_at)) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_anonymous,
       CAST(count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE host IS NULL) AS BIGINT) AS n_null_host
FROM web_events GROUP BY 1
