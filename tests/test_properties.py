"""Properties over random small graphs and scores (generated, not real data)."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings, strategies as st

from amity.operators import graph, words

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

adjacency_lists = st.dictionaries(
    st.integers(1, 30), st.lists(st.integers(1, 30), max_size=12), min_size=1, max_size=25)


def _frame(spark, lists):
    return spark.createDataFrame(sorted(lists.items()), "user_id long, friends array<long>")


def _true_edges(lists):
    listed = {(u, f) for u, fs in lists.items() for f in fs if f != u}
    return {(min(u, f), max(u, f)) for u, f in listed if (f, u) in listed}


@SETTINGS
@given(adjacency_lists)
def test_counts_match_brute_force_and_sum_to_three_triangles(spark, lists):
    edges = _true_edges(lists)
    nbrs = {}
    for a, b in edges:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    want = {(a, b): len(nbrs[a] & nbrs[b]) for a, b in edges}
    got = {(r.user_a, r.user_b): r.n_mutual
           for r in graph.mutual_friend_counts(graph.undirected_edges(_frame(spark, lists)))
           .collect()}
    assert got == want
    triangles = sum(1 for x, y, z in itertools.combinations(sorted(nbrs), 3)
                    if y in nbrs[x] and z in nbrs[x] and z in nbrs[y])
    assert sum(got.values()) == 3 * triangles


@SETTINGS
@given(adjacency_lists)
def test_pair_details_on_an_edge_equal_edge_details(spark, lists):
    edges = sorted(_true_edges(lists))
    if not edges:
        return
    adjacency = _frame(spark, lists)
    ids = sorted({u for e in edges for u in e})
    profiles = spark.createDataFrame([(u, f"n{u}", f"c{u}") for u in ids],
                                     "user_id long, first_name string, city string")
    a, b = edges[0]
    pair = [r.details for r in graph.pair_mutual_details(adjacency, profiles, a, b).collect()]
    per_edge = {(r.user_a, r.user_b): r.details
                for r in graph.mutual_friend_details(graph.undirected_edges(adjacency), profiles)
                .collect()}
    assert pair == ([per_edge[(a, b)]] if (a, b) in per_edge else [])


@SETTINGS
@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.integers(1, 6), min_size=1),
       st.integers(1, 6))
def test_top_n_with_ties_contains_top_k(spark, scores, n):
    df = spark.createDataFrame(sorted(scores.items()), "word string, n long")
    ties = {r.word: r.rank for r in words.top_n_with_ties(df, n).collect()}
    top = [r.word for r in words.top_k(df, n).collect()]
    assert set(top) <= set(ties)
    for w, rank in ties.items():
        assert rank == 1 + sum(1 for c in scores.values() if c > scores[w]) <= n


# generated texts mixing the characters the tokenizer rules distinguish
TEXT_ALPHABET = list("abnt'@#_:/.! \t") + ["http://", "https://", "n't", "N'T", "é", "ß", "Ω",
                                           "7", "٣", "😀", "中", "-", " ", "RT "]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(TEXT_ALPHABET), max_size=25).map("".join),
                min_size=1, max_size=20))
def test_tokenizer_matches_plain_rules_on_generated_text(spark, texts):
    from amity.operators import messages as msg
    from tests import reference_text as ref
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                               "kafka_partition int, kafka_offset long, text string")
    got = {r.kafka_offset: list(r.tokens) for r in msg.tokenize_messages(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ref.tokenize(text), repr(text)
