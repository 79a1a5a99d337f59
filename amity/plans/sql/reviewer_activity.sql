-- Per reviewer: review rows, rows with stars, mean stars.
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(stars) AS BIGINT) AS n_rated,
       avg(stars) AS avg_stars
FROM reviews GROUP BY user_id
