-- Listings whose reverse listing is missing, with whether the friend has a line.
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id)
SELECT a.u AS user_id, a.f AS friend_id,
       EXISTS (SELECT 1 FROM friend_lists x WHERE x.user_id = a.f) AS friend_has_line
FROM listed a
WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.u = a.f AND b.f = a.u)
