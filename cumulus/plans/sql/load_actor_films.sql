-- Distinct credits with a key and a year, as stored.
SELECT DISTINCT ON (actorid, filmid) actor, actorid, film, year, votes, rating, filmid
FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
