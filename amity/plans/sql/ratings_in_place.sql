-- Reviewer and stars of every review of a business in Stanford, CA.
SELECT r.user_id, r.stars FROM reviews r
WHERE r.business_id IN (SELECT business_id FROM businesses
                        WHERE strpos(full_address, 'Stanford, CA') > 0)
