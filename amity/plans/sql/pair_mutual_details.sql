-- Profiled common friends of the two users with the most edges (ties by id).
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id),
partners AS (SELECT a.u AS x, a.f AS y FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u),
ranked AS (SELECT x, row_number() OVER (ORDER BY count(*) DESC, x) AS r FROM partners GROUP BY x),
pair AS (SELECT (SELECT x FROM ranked WHERE r = 1) AS a, (SELECT x FROM ranked WHERE r = 2) AS b)
SELECT least(pair.a, pair.b) AS user_a, greatest(pair.a, pair.b) AS user_b,
       string_agg(pr.first_name || ':' || coalesce(pr.city, ''), ',' ORDER BY pr.user_id) AS details
FROM pair, user_profiles pr
WHERE pr.user_id IN (SELECT y FROM partners WHERE x = pair.a)
  AND pr.user_id IN (SELECT y FROM partners WHERE x = pair.b)
GROUP BY pair.a, pair.b
