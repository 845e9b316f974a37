-- Box-score game ids without a header, with rows and distinct players.
SELECT d.game_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (d.team_id, d.player_id)) AS BIGINT) AS n_players
FROM game_details d
WHERE d.game_id IS NOT NULL AND d.game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
GROUP BY d.game_id
