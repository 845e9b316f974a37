-- One row per actor: career span, counts, exact mean rating, votes and the latest rated year's class.
WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films),
yearly AS (
  SELECT actorid, year, arg_max(actor, filmid) AS name,
         CASE WHEN count(rating) = 0 THEN NULL
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 8 * count(rating) THEN 'star'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 7 * count(rating) THEN 'good'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 6 * count(rating) THEN 'average'
              ELSE 'bad' END AS cls
  FROM credits GROUP BY actorid, year)
SELECT c.actorid,
       (SELECT arg_max(y.name, y.year) FROM yearly y WHERE y.actorid = c.actorid) AS actor,
       CAST(min(c.year) AS INTEGER) AS first_year, CAST(max(c.year) AS INTEGER) AS last_year,
       CAST(count(*) AS BIGINT) AS n_films, CAST(count(DISTINCT c.year) AS BIGINT) AS n_active_years,
       CAST(count(c.rating) AS BIGINT) AS n_rated,
       CASE WHEN count(c.rating) > 0
            THEN CAST(sum(CAST(c.rating AS DECIMAL(5,1))) AS DOUBLE) / count(c.rating) END AS avg_rating,
       CAST(sum(c.votes) AS BIGINT) AS total_votes,
       (SELECT arg_max(y.cls, y.year) FROM yearly y WHERE y.actorid = c.actorid AND y.cls IS NOT NULL)
         AS current_class
FROM credits c GROUP BY c.actorid
