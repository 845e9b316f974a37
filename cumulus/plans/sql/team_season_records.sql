-- Win-loss record per team and season, with home and away wins.
WITH gam AS (SELECT DISTINCT ON (game_id) * FROM games),
sides AS (
  SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won, true AS at_home FROM gam WHERE home_team_wins IS NOT NULL
  UNION ALL
  SELECT visitor_team_id, season, home_team_wins = 0, false FROM gam WHERE home_team_wins IS NOT NULL)
SELECT team_id, season, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE won AND at_home) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE won AND NOT at_home) AS BIGINT) AS away_wins
FROM sides GROUP BY team_id, season
