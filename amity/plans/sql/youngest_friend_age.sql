-- Per user listing a friend, the smallest known friend age in 2018.
WITH y AS (
  SELECT user_id, trim(regexp_extract(dob, '[^/]*$')) AS t FROM user_profiles),
ages AS (
  SELECT user_id, 2018 - CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS age
  FROM y),
listed AS (SELECT user_id, unnest(friends) AS f FROM friend_lists)
SELECT l.user_id, CAST(min(a.age) AS INTEGER) AS min_age
FROM listed l LEFT JOIN ages a ON a.user_id = l.f
GROUP BY l.user_id
