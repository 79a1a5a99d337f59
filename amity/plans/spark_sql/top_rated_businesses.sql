-- Highest mean stars: aggregate reviews first, then join the distinct directory rows.
WITH averages AS (
  SELECT business_id, avg(stars) AS avg_rating FROM reviews
  WHERE stars IS NOT NULL GROUP BY business_id),
directory AS (SELECT DISTINCT business_id, full_address, categories FROM businesses)
SELECT d.business_id, d.full_address, d.categories, a.avg_rating
FROM directory d JOIN averages a ON a.business_id = d.business_id
ORDER BY a.avg_rating DESC, d.business_id ASC NULLS FIRST, d.full_address ASC NULLS FIRST,
         d.categories ASC NULLS FIRST
LIMIT {k}
