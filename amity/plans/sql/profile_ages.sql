-- Birth year (integer after the last '/', spaces trimmed) and age in 2018.
WITH y AS (
  SELECT user_id, trim(regexp_extract(dob, '[^/]*$')) AS t FROM user_profiles)
SELECT user_id,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS birth_year,
       CAST(2018 - CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END
            AS INTEGER) AS age
FROM y
