"""Friendship-graph operators: hand-sized fixtures, reference SQL, laws."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from amity.operators import graph
from amity.plans import graph_jobs
from tests.helpers import data_dir, duck

# A small made-up graph: users 1, 2, 3 form a triangle; 9 is a friend of 1 and 2;
# 10 is a friend of 9 only; 11 lists nobody. User 9 has no profile.
ADJACENCY = [(1, [2, 3, 9]), (2, [1, 3, 9]), (3, [1, 2]), (9, [1, 2, 10]), (10, [9]), (11, [])]
PROFILES = [
    (1, "Ana", "Ash", "1 Elm St", "Avon", "OH", "1/5/1990"),
    (2, "Bo", "Birch", "2 Oak St", "Bath", "OH", "3/3/1980"),
    (3, "Cy", "Cedar", "3 Ash St", "Cork", "OH", "2/30/2000"),
    (10, "Di", "Dale", "4 Fir St", "Dover", "OH", "7/7/1950"),
    (11, "Ed", "Elm", "5 Yew St", "Ely", "OH", " 1970 "),
]
PROFILE_SCHEMA = ("user_id long, first_name string, last_name string, street string, city string, "
                  "state string, dob string")


@pytest.fixture(scope="module")
def adjacency(spark):
    return spark.createDataFrame(ADJACENCY, "user_id long, friends array<long>")


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame(PROFILES, PROFILE_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_mutual_friends_fixture(adjacency):
    got = {(r.user_a, r.user_b): list(r.mutual)
           for r in graph.mutual_friends(graph.undirected_edges(adjacency)).collect()}
    assert got == {(1, 2): [3, 9], (1, 3): [2], (1, 9): [2], (2, 3): [1], (2, 9): [1],
                   (9, 10): []}


def test_dirty_listings_change_nothing(spark, adjacency):
    # one-sided listing (3 lists 11), self listing (1 lists 1), repeated id and repeated line
    dirty = spark.createDataFrame(
        [(1, [9, 2, 3, 9, 1]), (2, [1, 3, 9]), (3, [1, 2, 11]), (9, [1, 2, 10]), (10, [9]),
         (11, []), (10, [9])], "user_id long, friends array<long>")
    clean = graph.mutual_friends(graph.undirected_edges(adjacency))
    assert _rows(graph.mutual_friends(graph.undirected_edges(dirty))) == _rows(clean)


def test_counts_and_top_pairs(adjacency):
    edges = graph.undirected_edges(adjacency)
    counts = graph.mutual_friend_counts(edges)
    assert sum(r.n_mutual for r in counts.collect()) == 6
    assert graph.mutual_friend_counts(edges, keep_zero=False).count() == 5
    assert _rows(graph.top_pairs(counts, 2)) == [(1, 2, 2), (1, 3, 1)]


def test_details_and_pair_details(adjacency, profiles):
    edges = graph.undirected_edges(adjacency)
    got = {(r.user_a, r.user_b): r.details
           for r in graph.mutual_friend_details(edges, profiles).collect()}
    assert got == {(1, 2): "Cy:Cork", (1, 3): "Bo:Bath", (1, 9): "Bo:Bath",
                   (2, 3): "Ana:Avon", (2, 9): "Ana:Avon"}
    pair = graph.pair_mutual_details(adjacency, profiles, 9, 3).collect()
    assert [(r.user_a, r.user_b, r.details) for r in pair] == [(3, 9, "Ana:Avon,Bo:Bath")]
    assert graph.pair_mutual_details(adjacency, profiles, 1, 11).count() == 0
    with pytest.raises(ValueError):
        graph.pair_mutual_details(adjacency, profiles, 2, 2)


def test_ages(adjacency, profiles):
    ages = {r.user_id: r.min_age for r in graph.youngest_friend_age(adjacency, profiles).collect()}
    assert ages == {1: 18, 2: 18, 3: 28, 9: 28, 10: None}
    top = graph.top_youngest_friend_age(graph.youngest_friend_age(adjacency, profiles),
                                        profiles, 2).collect()
    assert [r.user_id for r in top] == [3, 1]
    years = {r.user_id: r.birth_year for r in graph.profile_ages(profiles).collect()}
    assert years == {1: 1990, 2: 1980, 3: 2000, 10: 1950, 11: 1970}


def test_pairs_with_profiles(adjacency, profiles):
    counts = graph.mutual_friend_counts(graph.undirected_edges(adjacency))
    joined = graph.top_pairs_with_profiles(counts, profiles, 3).collect()
    assert [(r.user_a, r.user_b) for r in joined] == [(1, 2), (1, 3), (2, 3)]
    first = graph.top_pairs_then_profiles(counts, profiles, 3).collect()
    assert [(r.user_a, r.user_b) for r in first] == [(1, 2), (1, 3)]


def _brute_suggestions(edges, k):
    nbrs = {}
    for a, b in edges:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    out = []
    for u in nbrs:
        cands = {}
        for w in nbrs[u]:
            for v in nbrs[w]:
                if v != u and v not in nbrs[u]:
                    cands[v] = cands.get(v, 0) + 1
        ranked = sorted(cands.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(u, v, n, i + 1) for i, (v, n) in enumerate(ranked)]
    return sorted(out)


def _brute_triangles(edges):
    nbrs = {}
    for a, b in edges:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    return {u: (len(ns), sum(1 for x, y in itertools.combinations(ns, 2) if y in nbrs[x]))
            for u, ns in nbrs.items()}


def test_hub_graph_suggestions_and_triangles(spark):
    # Made-up graph with two hubs, so hub blocks are split across tasks.
    rng = random.Random(7)
    pairs = set()
    for hub in (1000, 2000):
        for v in rng.sample(range(1, 400), 150):
            pairs.add((min(hub, v), max(hub, v)))
    for _ in range(600):
        a, b = rng.sample(range(1, 400), 2)
        pairs.add((min(a, b), max(a, b)))
    edges = spark.createDataFrame(sorted(pairs), "user_a long, user_b long")
    got = _rows(graph.friend_suggestions(edges, k=5, block_size=16))
    assert got == _brute_suggestions(pairs, 5)
    tri = {r.user_id: (r.n_friends, r.n_triangles)
           for r in graph.user_triangle_counts(edges).collect()}
    assert tri == _brute_triangles(pairs)
    total = sum(r.n_mutual for r in graph.mutual_friend_counts(edges).collect())
    assert total == sum(t for _, t in tri.values())


def test_results_survive_repartitioning(spark, adjacency):
    base = _rows(graph.mutual_friend_counts(graph.undirected_edges(adjacency)))
    shuffled = adjacency.repartition(5)
    assert _rows(graph.mutual_friend_counts(graph.undirected_edges(shuffled))) == base


GRAPH_JOBS = ["friend_pairs", "asymmetric_edges", "friend_list_quality", "mutual_friends",
              "mutual_friend_counts", "mutual_friend_counts_nonzero", "top_mutual_pairs",
              "mutual_friend_details", "youngest_friend_age", "top_youngest_friend_age",
              "top_pairs_with_profiles", "top_pairs_then_profiles", "profile_ages",
              "user_triangle_counts", "friend_suggestions", "friend_count_distribution",
              "pair_mutual_details"]


def test_pair_details_matches_brute_force(spark):
    path = data_dir("sf0.01")
    a, b = graph_jobs.default_detail_pair(spark, path)
    got = graph_jobs.pair_mutual_details(spark, path, a, b).collect()
    con = duck(path)
    want = con.execute(f"""
        WITH listed AS (SELECT DISTINCT user_id AS u, f FROM
                          (SELECT user_id, unnest(friends) AS f FROM friend_lists)
                        WHERE f IS NOT NULL AND f <> user_id),
        p AS (SELECT a.u AS x, a.f AS y FROM listed a JOIN listed b ON a.u = b.f AND a.f = b.u)
        SELECT string_agg(pr.first_name || ':' || coalesce(pr.city, ''), ',' ORDER BY pr.user_id)
        FROM user_profiles pr
        WHERE pr.user_id IN (SELECT y FROM p WHERE x = {a})
          AND pr.user_id IN (SELECT y FROM p WHERE x = {b})""").fetchone()[0]
    assert [(r.user_a, r.user_b, r.details) for r in got] == [(min(a, b), max(a, b), want)]


def test_reference_style_options(spark, adjacency, profiles):
    sentinel = graph.youngest_friend_age(adjacency, profiles, missing_age=10000)
    assert {r.user_id: r.min_age for r in sentinel.collect()}[10] == 10000
    top = graph.top_youngest_friend_age(sentinel, profiles, 2).collect()
    assert [r.user_id for r in top] == [10, 3]
    edges = spark.createDataFrame([(9, 10), (1, 2)], "user_a long, user_b long")
    assert _rows(graph.canonical_pairs(edges, "text")) == [(1, 2), (10, 9)]


def _hub_graph(spark, hub_degree=900, others=300, seed=3):
    # made-up graph: one hub linked to most users, plus sparse edges among the rest
    rng = random.Random(seed)
    pairs = {(0, v) for v in range(1, hub_degree + 1)}
    for _ in range(others):
        a, b = rng.sample(range(1, hub_degree + 1), 2)
        pairs.add((min(a, b), max(a, b)))
    return pairs, spark.createDataFrame(sorted(pairs), "user_a long, user_b long")


def test_hub_out_degree_is_bounded_by_orientation(spark):
    pairs, edges = _hub_graph(spark)
    out = graph.oriented_edges(edges).groupBy("src").count().agg({"count": "max"}).first()[0]
    assert out <= (2 * len(pairs)) ** 0.5
    hub_out = graph.oriented_edges(edges).where("src = 0").count()
    assert hub_out == 0


def test_two_path_join_keys_are_bounded_by_blocks(spark):
    pairs, edges = _hub_graph(spark)
    block = 100
    per_key = (graph.two_path_pairs(edges, block).groupBy("middle", "block_u", "block_v")
               .count().agg({"count": "max"}).first()[0])
    assert per_key <= 2 * block * block
    total = graph.two_path_pairs(edges, block).count()
    nbrs = {}
    for a, b in pairs:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    assert total == sum(len(n) * (len(n) - 1) // 2 for n in nbrs.values())


def test_list_lengths_orient_edges_without_joins(spark):
    # made-up lists: user 2 has two lines of different lengths, and nobody lists user 9 back
    lines = spark.createDataFrame([(1, [2, 3, 9]), (2, [1]), (2, [3, 1, None, 2]), (3, [2, 1]), (4, None)],
                                  "user_id long, friends array<long>")
    assert _rows(graph.sized_edges(lines)) == [(1, 2, 3, 4), (1, 3, 3, 2), (2, 3, 4, 2)]
    even = graph.sized_edges(lines.where("user_id <> 2").unionAll(spark.createDataFrame([(2, [1, 3])], lines.schema)))
    assert "Join" not in graph.oriented_edges(even)._jdf.queryExecution().optimizedPlan().toString()
    for edges in (even, graph.sized_edges(lines), graph.undirected_edges(lines)):
        assert [sorted(triangle) for triangle in _rows(graph.triangles(edges))] == [[1, 2, 3]]


def test_users_with_the_same_short_hash_are_told_apart(spark):
    alike = (spark.range(10, 3000).groupBy(graph._short_hash(F.col("id"))).agg(F.collect_list("id").alias("ids"))
             .where(F.size("ids") > 1).first().ids)
    edges = spark.createDataFrame([(1, 2, 1, 2), (1, alike[0], 1, 9), (2, alike[0], 2, 9), (2, alike[1], 2, 9)],
                                  "user_a long, user_b long, size_a int, size_b int")
    assert _rows(graph.triangles(edges)) == [(1, 2, alike[0])]
