-- Users per number of edge partners.
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id),
partners AS (SELECT a.u, a.f FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u),
degree AS (SELECT u, count(*) AS d FROM partners GROUP BY u)
SELECT CAST(d AS BIGINT) AS n_friends, CAST(count(*) AS BIGINT) AS n_users FROM degree GROUP BY d
