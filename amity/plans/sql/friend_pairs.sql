-- Clean undirected edges: both ends list each other; self listings ignored.
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id)
SELECT a.u AS user_a, a.f AS user_b
FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u
WHERE a.u < a.f
