-- Violations of each declared rule of the actor history (a NULL rule passes).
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
  GROUP BY f.actorid, f.current_year),
h AS (
  SELECT actorid, arg_max(actor, current_year) AS actor_name, quality_class, is_active,
         min(current_year) AS start_date, max(current_year) AS end_date,
         (SELECT max(year) FROM credits) AS current_year
  FROM (SELECT *, current_year - row_number() OVER (
               PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS grp FROM state)
  GROUP BY actorid, quality_class, is_active, grp),
counts AS (
  SELECT count(*) FILTER (WHERE actor_name IS NULL) AS actor_name_not_null,
         count(*) FILTER (WHERE start_date IS NULL) AS start_date_not_null,
         count(*) FILTER (WHERE start_date < 1970) AS start_date_min_1970,
         count(*) FILTER (WHERE end_date < start_date) AS end_date_after_start,
         count(*) FILTER (WHERE current_year IS NULL) AS current_year_not_null,
         count(*) FILTER (WHERE current_year < start_date) AS current_year_after_start,
         count(*) FILTER (WHERE quality_class NOT IN ('star', 'good', 'average', 'bad'))
           AS quality_class_domain
  FROM h)
SELECT rule, CAST(n_violations AS BIGINT) AS n_violations
FROM counts UNPIVOT (n_violations FOR rule IN (actor_name_not_null, start_date_not_null,
  start_date_min_1970, end_date_after_start, current_year_not_null, current_year_after_start,
  quality_class_domain))
