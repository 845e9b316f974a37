-- Distinct device rows.
SELECT DISTINCT * FROM devices
