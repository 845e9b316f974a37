-- Per actor, the longest run of consecutive credit years (earliest on ties).
WITH y AS (SELECT DISTINCT actorid, year FROM actor_films),
runs AS (
  SELECT actorid, min(year) AS s, max(year) AS e, count(*) AS n
  FROM (SELECT *, year - row_number() OVER (PARTITION BY actorid ORDER BY year) AS g FROM y)
  GROUP BY actorid, g),
ranked AS (SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY n DESC, s) AS r FROM runs)
SELECT actorid, CAST(n AS INTEGER) AS streak_years, CAST(s AS INTEGER) AS streak_start,
       CAST(e AS INTEGER) AS streak_end
FROM ranked WHERE r = 1
