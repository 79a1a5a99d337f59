-- Top pairs among profiled users, over the mutual_friend_counts view.
SELECT c.n_mutual,
       c.user_a, a.first_name AS a_first, a.last_name AS a_last, a.street AS a_street,
       c.user_b, b.first_name AS b_first, b.last_name AS b_last, b.street AS b_street
FROM mutual_friend_counts c
JOIN user_profiles a ON a.user_id = c.user_a
JOIN user_profiles b ON b.user_id = c.user_b
ORDER BY c.n_mutual DESC, c.user_a, c.user_b
LIMIT {k}
