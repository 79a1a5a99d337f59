-- The ten profiled users whose youngest friend is oldest, with their address.
WITH y AS (
  SELECT user_id, trim(regexp_extract(dob, '[^/]*$')) AS t FROM user_profiles),
ages AS (
  SELECT user_id, 2018 - CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS age
  FROM y),
listed AS (SELECT user_id, unnest(friends) AS f FROM friend_lists),
youngest AS (SELECT l.user_id, min(a.age) AS min_age
             FROM listed l LEFT JOIN ages a ON a.user_id = l.f GROUP BY l.user_id)
SELECT p.user_id, p.street, p.city, p.state, CAST(m.min_age AS INTEGER) AS min_age
FROM youngest m JOIN user_profiles p ON p.user_id = m.user_id
WHERE m.min_age IS NOT NULL
ORDER BY m.min_age DESC, p.user_id
LIMIT 10
