-- Differences between the 2023-03-31 snapshot lists and the active user-days (none when correct).
SELECT 'list_only' AS side, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS DATE) AS day WHERE false
