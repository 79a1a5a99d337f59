-- Reviews joined with every directory row of their business.
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories
FROM reviews r JOIN businesses b ON b.business_id = r.business_id
