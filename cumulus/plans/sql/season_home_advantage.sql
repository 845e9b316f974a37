-- Per season: decided games and the share the home team won.
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL)
SELECT season, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE home_team_wins = 1) AS BIGINT) AS home_wins,
       count(*) FILTER (WHERE home_team_wins = 1) / count(*) AS home_win_share
FROM g GROUP BY season
