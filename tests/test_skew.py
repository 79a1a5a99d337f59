"""Jobs stay exact when one key holds a third of all rows (made-up inputs)."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from amity.operators import graph
from amity.plans import graph_jobs, review_jobs


@pytest.fixture(scope="module")
def hub_folder(spark):
    # made-up friendships: user 0 holds a third of all edges
    rng = random.Random(4)
    adj = {u: set() for u in range(4500)}
    for v in range(1, 1501):
        adj[0].add(v)
        adj[v].add(0)
    while sum(len(f) for f in adj.values()) < 9000:
        a, b = rng.sample(range(1, 4500), 2)
        adj[a].add(b)
        adj[b].add(a)
    folder = tempfile.mkdtemp(prefix="amity-hub-")
    rows = [(u, sorted(f)) for u, f in adj.items()]
    spark.createDataFrame(rows, "user_id long, friends array<long>").write.parquet(
        os.path.join(folder, "friend_lists.parquet"))
    return folder


#: Jobs that list triangles.
LISTING = ["mutual_friend_counts_nonzero", "user_triangle_counts", "mutual_friend_details",
           "top_pairs_with_profiles", "top_mutual_pairs", "top_pairs_then_profiles", "mutual_friend_counts",
           "mutual_friends"]


@pytest.mark.parametrize("job", LISTING)
def test_wedges_are_never_rows(spark, hub_folder, capsys, job):
    from amity import tables
    profiles = spark.createDataFrame([(i, "A", "B", "C St", "D") for i in range(9)],  # made-up people
                                     "user_id long, first_name string, last_name string, street string, city string")
    with pytest.MonkeyPatch.context() as patch:
        load = tables.load
        patch.setattr(tables, "load", lambda s, d, name: profiles if name == "user_profiles" else load(s, d, name))
        getattr(graph_jobs, job)(spark, hub_folder).explain()
    assert "array_intersect(later" in capsys.readouterr().out


@pytest.fixture(scope="module")
def hot_business_folder(spark):
    # made-up directory and reviews: business "hot" holds a third of all reviews
    rng = random.Random(9)
    businesses = [(f"b{i}", f"{i} Elm St{'Stanford, CA' if i % 3 == 0 else 'Avon, OH'} 1",
                   "List(Food)") for i in range(200)]
    businesses += [("hot", "1 Main StStanford, CA 94305", "List(Cafes)"), businesses[5]]
    reviews = []
    for i in range(6000):
        business = "hot" if i % 3 == 0 else f"b{rng.randrange(220)}"
        stars = None if i % 97 == 0 else float(rng.randint(1, 5))
        reviews.append((f"r{i}", f"u{rng.randrange(500)}", business, stars))
    reviews += reviews[:30]
    folder = tempfile.mkdtemp(prefix="amity-hot-")
    spark.createDataFrame(businesses, "business_id string, full_address string, categories string"
                          ).write.parquet(os.path.join(folder, "businesses.parquet"))
    spark.createDataFrame(reviews, "review_id string, user_id string, business_id string, "
                                   "stars double").repartition(16).write.parquet(
        os.path.join(folder, "reviews.parquet"))
    return folder


def test_salted_join_equals_a_plain_join(spark):
    from amity.operators.joins import salted_join
    from tests.helpers import rows_of
    # made-up rows: key "h" holds most of the big side; "x" has no match
    big = spark.createDataFrame([("h", i) for i in range(500)] + [("a", 1), ("b", 2), ("x", 3),
                                                                   (None, 4)], "k string, v int")
    small = spark.createDataFrame([("h", "H1"), ("h", "H2"), ("a", "A"), ("b", "B")],
                                  "k string, w string")
    salted = salted_join(big, small, "k", "inner", hot_share=0.1)
    # "h" holds 500 of 504 rows, about 10 fair shares of 50.4 rows: about 10 salts
    assert salted.where("k = 'h'").count() == 1000
    for how in ("inner", "left"):
        want = rows_of(big.join(small, "k", how))
        got = rows_of(salted_join(big, small, "k", how, hot_share=0.1))
        assert got == want


def test_youngest_friend_age_salted_path(spark, hub_folder):
    from amity.operators import graph
    from tests.helpers import rows_of
    adjacency = spark.read.parquet(os.path.join(hub_folder, "friend_lists.parquet"))
    profiles = spark.createDataFrame([(u, f"1/1/{1950 + u % 50}") for u in range(0, 4500, 2)],
                                     "user_id long, dob string")
    broadcast_rows = rows_of(graph.youngest_friend_age(adjacency, profiles))
    salted_rows = rows_of(graph.youngest_friend_age(adjacency, profiles, max_lookup_rows=10))
    assert salted_rows == broadcast_rows


def test_details_and_asymmetric_edges_on_the_salted_path(spark, hub_folder):
    from amity.operators import graph
    from tests.helpers import rows_of
    adjacency = spark.read.parquet(os.path.join(hub_folder, "friend_lists.parquet"))
    profiles = spark.createDataFrame([(u, f"n{u}", None if u % 7 == 0 else f"c{u}")
                                      for u in range(0, 4500, 3)],
                                     "user_id long, first_name string, city string")
    edges = graph.undirected_edges(adjacency)
    assert (rows_of(graph.mutual_friend_details(edges, profiles, max_lookup_rows=10))
            == rows_of(graph.mutual_friend_details(edges, profiles)))


@pytest.fixture
def small_partitions(spark):
    """Joins are shuffled, and a partition counts as skewed from a few kilobytes on."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _splits_a_join(df) -> bool:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_the_reviews_of_a_hot_business_are_split(spark, hot_business_folder, small_partitions):
    assert _splits_a_join(review_jobs.ratings_in_place(spark, hot_business_folder))


def test_the_edges_of_a_hub_are_split(spark, small_partitions):
    # made-up edges: user 0 has a third of them; several files, as a shuffle splits by its map tasks
    edges = [(0, v) for v in range(1, 4001)] + [(v, v + 1) for v in range(1, 8001)]
    frame = spark.createDataFrame(edges, "user_a long, user_b long").repartition(16)
    assert _splits_a_join(graph.oriented_edges(frame))
