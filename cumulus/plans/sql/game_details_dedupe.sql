-- One box-score row per (game, team, player).
WITH det AS (SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details)
SELECT * FROM det
