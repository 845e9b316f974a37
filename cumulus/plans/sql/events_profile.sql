-- Row count and event time range of the raw log.
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM web_events
