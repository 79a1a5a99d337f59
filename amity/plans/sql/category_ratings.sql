WITH named AS (
  SELECT DISTINCT business_id, trim(piece, ' ') AS category
  FROM (SELECT business_id, unnest(string_split(categories[6:-2], ',')) AS piece
        FROM businesses WHERE categories LIKE 'List(%)')
  WHERE trim(piece, ' ') <> ''
)
SELECT category, count(DISTINCT n.business_id)::BIGINT AS n_businesses,
       count(r.stars)::BIGINT AS n_reviews, avg(r.stars) AS avg_rating
FROM named n LEFT JOIN reviews r ON r.business_id = n.business_id
GROUP BY category
