-- Minutes texts that are neither digits nor digits:digits, with counts.
WITH det AS (SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details)
SELECT min AS min_text, CAST(count(*) AS BIGINT) AS n_rows FROM det
WHERE min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+(:[0-9]+)?')
GROUP BY min
