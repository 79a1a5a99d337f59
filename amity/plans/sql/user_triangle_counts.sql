-- Per user with an edge: partners, and edges among those partners.
WITH listed AS (
  SELECT DISTINCT user_id AS u, f FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id),
edges AS (SELECT a.u AS user_a, a.f AS user_b FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u
          WHERE a.u < a.f),
partners AS (SELECT user_a AS x, user_b AS y FROM edges UNION ALL SELECT user_b, user_a FROM edges),
degree AS (SELECT x AS user_id, count(*) AS n_friends FROM partners GROUP BY x),
closed AS (SELECT p.x AS user_id, count(*) AS n_triangles
           FROM partners p JOIN partners q ON q.x = p.x AND p.y < q.y
           JOIN edges e ON e.user_a = p.y AND e.user_b = q.y
           GROUP BY p.x)
SELECT d.user_id, CAST(d.n_friends AS BIGINT) AS n_friends,
       CAST(coalesce(c.n_triangles, 0) AS BIGINT) AS n_triangles
FROM degree d LEFT JOIN closed c ON c.user_id = d.user_id
