-- Number of reviews of businesses in Stanford, CA.
SELECT CAST(count(*) AS BIGINT) AS n FROM reviews r
WHERE r.business_id IN (SELECT business_id FROM businesses
                        WHERE strpos(full_address, 'Stanford, CA') > 0)
