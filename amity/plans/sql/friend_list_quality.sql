-- One-row validation summary of the adjacency input.
WITH listed_all AS (SELECT user_id, unnest(friends) AS f FROM friend_lists),
listed AS (SELECT DISTINCT user_id AS u, f FROM listed_all WHERE f IS NOT NULL AND f <> user_id),
edges AS (SELECT a.u AS user_a, a.f AS user_b FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u
          WHERE a.u < a.f)
SELECT
  CAST((SELECT count(*) FROM friend_lists) AS BIGINT) AS n_lines,
  CAST((SELECT count(DISTINCT user_id) FROM friend_lists) AS BIGINT) AS n_users,
  CAST((SELECT count(*) FROM friend_lists)
       - (SELECT count(*) FROM (SELECT DISTINCT user_id, friends FROM friend_lists)) AS BIGINT)
    AS n_repeated_lines,
  CAST((SELECT count(*) FROM (SELECT user_id FROM friend_lists GROUP BY user_id
                              HAVING max(len(friends)) = 0)) AS BIGINT) AS n_empty_users,
  CAST((SELECT count(DISTINCT user_id) FROM friend_lists WHERE list_contains(friends, user_id))
       AS BIGINT) AS n_self_loops,
  CAST((SELECT coalesce(sum(len(friends) - len(list_distinct(friends))), 0) FROM friend_lists)
       AS BIGINT) AS n_repeated_ids,
  CAST((SELECT count(*) FROM listed a
        WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.u = a.f AND b.f = a.u)) AS BIGINT)
    AS n_one_sided,
  CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, f FROM listed_all WHERE f IS NOT NULL) d
        WHERE NOT EXISTS (SELECT 1 FROM friend_lists x WHERE x.user_id = d.f)) AS BIGINT)
    AS n_dangling,
  CAST((SELECT count(*) FROM edges) AS BIGINT) AS n_edges
