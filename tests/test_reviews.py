"""Review operators: duplicate-heavy fixtures and reference SQL."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

from amity.operators import reach
from amity.operators import reviews as ops
from amity.plans import review_jobs
from amity.plans.reference import reference_sql
from tests.helpers import assert_same, data_dir, duck


# Made-up directory and reviews: a business listed twice, a lower-case place,
# a business without reviews, an '_' in an address, a review of an unknown
# business and a review without stars.
@pytest.fixture(scope="module")
def businesses(spark):
    return spark.createDataFrame(
        [("b1", "1 Oak StAvon, OH 1", "List(Cafes)"), ("b1", "1 Oak StAvon, OH 1", "List(Cafes)"),
         ("b2", "2 Elm Stavon, oh 2", None), ("b3", "3 Ash StAvon, OH 3", "List()"),
         ("b4", "4 Fir St A_on, OH", None)],
        "business_id string, full_address string, categories string")


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(
        [("r1", "u1", "b1", 4.0), ("r1", "u1", "b1", 4.0), ("r2", "u2", "b1", 1.0),
         ("r3", "u2", "b2", 5.0), ("r4", "u3", "b9", 5.0), ("r5", "u4", "b1", None)],
        "review_id string, user_id string, business_id string, stars double")


def test_place_is_a_literal_substring(reviews, businesses):
    rows = sorted(tuple(r) for r in ops.ratings_in_place(reviews, businesses, "Avon, OH")
                  .collect())
    assert rows == sorted([("u1", 4.0), ("u1", 4.0), ("u2", 1.0), ("u4", None)])
    assert ops.ratings_in_place(reviews, businesses, "A_on").count() == 0
    assert ops.place_review_count(reviews, businesses, "Avon, OH").first().n == 4
    hist = {r.stars: r.n for r in ops.place_star_histogram(reviews, businesses, "Avon, OH")
            .collect()}
    assert hist == {4.0: 2, 1.0: 1, None: 1}


def test_top_rated_and_averages(reviews, businesses):
    top = [(r.business_id, r.avg_rating) for r in ops.top_rated_businesses(reviews, businesses)
           .collect()]
    assert top == [("b2", 5.0), ("b1", 3.0)]
    avg = {r.business_id: (r.n_reviews, r.avg_rating)
           for r in ops.business_average_ratings(reviews).collect()}
    assert avg == {"b1": (3, 3.0), "b2": (1, 5.0), "b9": (1, 5.0)}


def test_directory_conflicts_and_orphans(reviews, businesses):
    assert ops.business_directory(businesses).count() == 4
    conflicts = {r.business_id: (r.n_rows, r.n_versions)
                 for r in ops.business_conflicts(businesses).collect()}
    assert conflicts == {"b1": (2, 1)}
    assert [r.review_id for r in ops.orphan_reviews(reviews, businesses).collect()] == ["r4"]
    assert ops.reviews_with_business(reviews, businesses).count() == 9


REVIEW_JOBS = ["business_directory", "business_conflicts", "reviews_with_business",
               "ratings_in_place", "place_review_count", "place_star_histogram",
               "business_average_ratings", "top_rated_businesses", "orphan_reviews",
               "reviewer_activity"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job", ["place_top_reviewers", "category_ratings"])
def test_reports_match_reference_sql(spark, folder, job):
    path = data_dir(folder)
    assert_same(getattr(review_jobs, job)(spark, path), duck(path), reference_sql(job))


def test_categories_count_each_business_once(spark, reviews):
    # made-up directory: a business listed twice, spaces, empty pieces and text of another form
    directory = spark.createDataFrame(
        [("b1", "List(Food, Cafes)"), ("b1", "List(Food)"), ("b2", "List(,  Food ,)"), ("b3", "List()"),
         ("b4", "Food"), ("b5", None), ("b6", "List(Bars)")], "business_id string, categories string")
    rows = {r.category: (r.n_businesses, r.n_reviews, r.avg_rating)
            for r in ops.category_ratings(reviews, directory).collect()}
    assert rows == {"Food": (2, 4, 3.5), "Cafes": (1, 3, 3.0), "Bars": (1, 0, None)}


def test_also_reviewed_equals_brute_force(spark):
    rng = random.Random(4)
    # made-up reviews: one reviewer has been everywhere, some review a place twice or without stars
    rows = [(f"u{rng.randrange(25)}", f"b{rng.randrange(40)}", rng.choice([None, 1.0, 5.0])) for _ in range(300)]
    rows += [("all", f"b{i}", 3.0) for i in range(40)] + [("one", "alone", 3.0)]
    reviewers = defaultdict(set)
    for user, business, _ in rows:
        reviewers[business].add(user)
    want = set()
    for a in reviewers:
        shared = sorted((-len(reviewers[a] & reviewers[b]), b) for b in reviewers if b != a and reviewers[a] & reviewers[b])
        want |= {(a, b, -n, rank) for rank, (n, b) in enumerate(shared[:5], 1)}
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    for block_size in (8, 1024):
        assert {tuple(r) for r in ops.also_reviewed(reviews, 5, block_size).collect()} == want
    # blocks split the reviewer of everything: no join key gives more pairs than two blocks have
    busiest = ops.shared_reviewer_pairs(reviews, 8).count()
    assert busiest == sum(len(reviewers[a] & reviewers[b]) for a in reviewers for b in reviewers if a < b)


def test_categories_end_at_the_end_of_the_text(spark):
    businesses = spark.createDataFrame([("a", "List(Food)\n"), ("b", "List(Cafes)")], "business_id string, categories string")
    reviews = spark.createDataFrame([("a", 1.0)], "business_id string, stars double")
    assert [tuple(r) for r in ops.category_ratings(reviews, businesses).collect()] == [("Cafes", 1, 0, None)]


def exact_reach(reviews, businesses) -> dict:
    """Reviewers per category and state, and in total, counted with Python sets."""
    places = defaultdict(lambda: (set(), set()))
    for business, category, state in businesses:
        places[business][0].add(category)
        places[business][1].add(state)
    users = defaultdict(set)
    for user, business in reviews:
        categories, states = places.get(business, ((), ()))
        for category in {*categories, None} if business in places else ():
            for state in {*states, None}:
                users[category, state].add(user)
    return {key: len(found) for key, found in users.items()}


def test_reach_adds_new_reviews_to_stored_summaries(spark):
    # made-up directory: a business in two categories, one in two states, one that names neither
    listed = [("a", "Food", "OH"), ("a", "Bars", "OH"), ("b", "Food", "AZ"), ("b", "Food", "OH"), ("c", None, None)]
    businesses = spark.createDataFrame(
        [(b, f"1 Oak StAvon, {s.lower()} 44011" if s else "Avon, OH", f"List( {c} )" if c else "Food") for b, c, s in listed],
        "business_id string, full_address string, categories string")
    rng = random.Random(4)
    rows = [(f"u{rng.randrange(9000)}", rng.choice("aaaabcx")) for _ in range(20_000)]
    path = tempfile.mkdtemp(prefix="amity-reach-") + "/summaries"
    for part in (rows[:12_000], rows[8_000:], rows[:10]):  # some arrive twice
        reach.add_to_reach(spark.createDataFrame(part, "user_id string, business_id string"), businesses, path)
    found = {(r.category, r.state): r.est_reviewers for r in reach.reviewer_reach(spark, path).collect()}
    want = exact_reach(rows, listed)
    assert found.keys() == want.keys()
    assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in want.items())


def test_the_last_state_of_an_address_counts(spark):
    frame = spark.createDataFrame([("a", "Mesa, AZ 12345\nAvon, oh 44011"), ("b", "Avon, OHIO 44011"), ("c", None)],
                                  "business_id string, full_address string")
    assert [tuple(r) for r in reach.business_states(frame).collect()] == [("a", "OH")]
