-- Non-null star count and mean stars per reviewed business id.
SELECT business_id, CAST(count(stars) AS BIGINT) AS n_reviews, avg(stars) AS avg_rating
FROM reviews GROUP BY business_id
