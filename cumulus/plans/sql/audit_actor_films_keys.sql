-- Raw credit keys on two or more rows.
SELECT actorid, filmid, CAST(count(*) AS BIGINT) AS n_rows
FROM actor_films GROUP BY actorid, filmid HAVING count(*) > 1
