-- Per actor and year with credits: distinct films, exact mean rating, class.
WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films)
SELECT actorid, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_films,
       CASE WHEN count(rating) > 0
            THEN CAST(sum(CAST(rating AS DECIMAL(5,1))) AS DOUBLE) / count(rating) END AS avg_rating,
       CASE WHEN count(rating) = 0 THEN NULL
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 8 * count(rating) THEN 'star'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 7 * count(rating) THEN 'good'
              WHEN sum(CAST(rating AS DECIMAL(5,1))) > 6 * count(rating) THEN 'average'
              ELSE 'bad' END AS quality_class
FROM credits GROUP BY actorid, year
