-- Per year, actors whose class differs (null-safe) from the year before, by old and new class.
WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films),
yearly AS (
  SELECT actorid, year, arg_max(actor, filmid) AS name,
         CASE WHEN count(rating) = 0 THEN NULL
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 8 * count(rating) THEN 'star'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 7 * count(rating) THEN 'good'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 6 * count(rating) THEN 'average'
              ELSE 'bad' END AS cls
  FROM credits GROUP BY actorid, year),
frame AS (
  SELECT a.actorid, CAST(unnest(generate_series(a.y0, b.ymax)) AS INTEGER) AS current_year
  FROM (SELECT actorid, min(year) AS y0 FROM credits GROUP BY actorid) a,
       (SELECT (SELECT max(year) FROM credits) AS ymax) b
  WHERE a.y0 <= b.ymax),
state AS (
  SELECT f.actorid, f.current_year,
         arg_max(y.name, y.year) AS actor,
         arg_max(y.cls, y.year) FILTER (WHERE y.cls IS NOT NULL) AS quality_class,
         bool_or(y.year = f.current_year) AS is_active
  FROM frame f JOIN yearly y ON y.actorid = f.actorid AND y.year <= f.current_year
  GROUP BY f.actorid, f.current_year)
SELECT CAST(cur.current_year AS INTEGER) AS year, prev.quality_class AS from_class,
       cur.quality_class AS to_class, CAST(count(*) AS BIGINT) AS n_actors
FROM state cur JOIN state prev
  ON prev.actorid = cur.actorid AND prev.current_year = cur.current_year - 1
WHERE prev.quality_class IS DISTINCT FROM cur.quality_class
GROUP BY ALL
