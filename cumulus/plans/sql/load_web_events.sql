-- Distinct hits with a host, with their event date.
SELECT DISTINCT url, referrer, user_id, device_id, host, event_time, received_at,
       CAST(event_time AS DATE) AS event_date
FROM web_events WHERE host IS NOT NULL
