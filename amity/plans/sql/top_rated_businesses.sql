-- The ten directory rows with the highest mean stars (join first, then average).
WITH rows_ AS (SELECT DISTINCT business_id, full_address, categories FROM businesses),
joined AS (SELECT b.business_id, b.full_address, b.categories, r.stars
           FROM rows_ b JOIN reviews r ON r.business_id = b.business_id
           WHERE r.stars IS NOT NULL)
SELECT business_id, full_address, categories, avg(stars) AS avg_rating
FROM joined GROUP BY business_id, full_address, categories
ORDER BY avg_rating DESC, business_id NULLS FIRST, full_address NULLS FIRST, categories NULLS FIRST
LIMIT 10
