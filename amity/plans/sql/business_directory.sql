-- Distinct directory rows.
SELECT DISTINCT business_id, full_address, categories FROM businesses
