SELECT user_id, count(*)::BIGINT AS n_reviews
FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford, CA'))
GROUP BY user_id
ORDER BY n_reviews DESC, user_id
LIMIT 10
