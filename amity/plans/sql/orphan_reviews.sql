-- Review rows whose business id is not in the directory.
SELECT review_id, user_id, business_id, stars FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
