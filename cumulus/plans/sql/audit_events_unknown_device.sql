-- Hits whose non-null device id has no device row.
SELECT e.* FROM web_events e
WHERE e.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = e.device_id)
