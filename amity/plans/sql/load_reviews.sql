SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars,
       CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business'
            WHEN stars IS NULL OR isnan(stars) THEN 'no_stars' END AS reason
FROM reviews
