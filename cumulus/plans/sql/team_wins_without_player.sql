-- Wins of a team with a player available and absent; relisted games count by their lowest id.
WITH g AS (
  SELECT DISTINCT game_id, game_date_est, season, home_team_id, visitor_team_id, home_team_wins
  FROM games WHERE home_team_wins IS NOT NULL),
counted AS (
  SELECT * FROM g WHERE NOT EXISTS (
    SELECT 1 FROM g AS o WHERE o.game_date_est = g.game_date_est AND o.home_team_id = g.home_team_id
      AND o.visitor_team_id = g.visitor_team_id AND o.game_id < g.game_id)),
p AS (
  SELECT DISTINCT game_id, team_id, player_id,
         coalesce(contains(comment, 'DNP') OR contains(comment, 'DND') OR contains(comment, 'NWT'),
                  false) AS absent
  FROM game_details),
r AS (
  SELECT p.player_id, p.team_id, c.season, p.absent,
         CASE WHEN p.team_id = c.home_team_id THEN c.home_team_wins = 1
              ELSE c.home_team_wins = 0 END AS won
  FROM p JOIN counted AS c ON c.game_id = p.game_id
   AND p.team_id IN (c.home_team_id, c.visitor_team_id))
SELECT player_id, team_id, season,
       count(*) FILTER (NOT absent) AS games_available,
       count(*) FILTER (NOT absent AND won) AS wins_available,
       CASE WHEN count(*) FILTER (NOT absent) > 0 THEN
         100.0::DOUBLE * count(*) FILTER (NOT absent AND won) / count(*) FILTER (NOT absent) END
         AS win_pct_available,
       count(*) FILTER (absent) AS games_absent,
       count(*) FILTER (absent AND won) AS wins_absent,
       CASE WHEN count(*) FILTER (absent) > 0 THEN
         100.0::DOUBLE * count(*) FILTER (absent AND won) / count(*) FILTER (absent) END AS win_pct_absent
FROM r GROUP BY 1, 2, 3
