import random

import numpy as np

from amity.llm import raking

rng = random.Random(6)


def test_totals_meet_all_targets():
    tokens = np.array([rng.randrange(1, 1000) for _ in range(24)], dtype=float)
    places = [np.arange(24) % 2, np.arange(24) // 2 % 3, np.arange(24) // 6]
    targets = [np.array([0.3, 0.7]), np.array([0.2, 0.5, 0.3]), np.full(4, 0.25)]
    mass = raking.rake(tokens, places, targets)
    for place, target in zip(places, targets):
        assert np.allclose(np.bincount(place, mass) / tokens.sum(), target, atol=1e-6)


def test_sample_keeps_the_target_mix(spark):
    # made-up documents: one source holds most of them
    rows = [(i, "token = x " * (i % 3) + "some words here " * 10, "en" if i % 5 else "fr", "web" if i % 4 else "books",
             "clashing name") for i in range(8000)]
    rows += [(9000, None, None, None, None), (9001, "", "en", "web", None), (None, "no id", "en", "web", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight string")
    targets = {"source": {"web": 0.5, "books": 0.5, "absent": 0.3}}
    sample = raking.sample_to_targets(docs, targets)
    assert sample.columns == docs.columns
    got = [len(r.text.split()) * (1 if r.source == "books" else -1) for r in sample.collect() if r.text]
    assert len(got) > 2000 and abs(sum(got)) < 0.05 * sum(map(abs, got))
    assert raking.calibrated(docs, targets).count() == len(rows)
    assert raking.sample_to_targets(docs.limit(0)).count() == 0


def test_a_rare_cell_does_not_lower_the_rate(spark):
    # made-up documents: two equal sources, and one document with a source and language of its own
    rows = [(i, "some words here " * 30, "en", f"source{i % 2}") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (-1, "rare words " * 5, "xx", "rare")],
                                 "doc_id long, text string, lang string, source string")
    drawn = {r.doc_id for r in raking.sample_to_targets(docs).collect()}
    assert -1 in drawn and len(drawn) > 1900


def test_every_category_has_its_own_target(spark, monkeypatch):
    # made-up documents: 300 sources of very different size, each in two languages
    rows = [(i, "word " * (1 + i % 300) * (1 + i // 300), "en" if i < 300 else "fr", f"host{i % 300}")
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    tokens = {f"host{i}": 3 * (i + 1) for i in range(300)}
    want = {k: n ** raking.FLATTEN for k, n in tokens.items()}
    for held in (raking.HELD_CELLS, 10):  # also with the cells raked in Spark
        monkeypatch.setattr(raking, "HELD_CELLS", held)
        got = dict.fromkeys(tokens, 0.0)
        for r in raking.calibrated(docs).select("source", "n_tokens", "weight").collect():
            got[r.source] += r.n_tokens * r.weight
        for source in tokens:
            assert abs(got[source] / sum(tokens.values()) - want[source] / sum(want.values())) < 1e-5


def test_cells_too_many_to_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b " * (i % 7), "en", f"host{i % 50}") for i in range(500)],
                                 "doc_id long, text string, lang string, source string")
    table = lambda: sorted(map(tuple, raking.calibrated(docs).drop("row").collect()))
    want = table()
    monkeypatch.setattr(raking, "within_rows", lambda weights: False)
    assert table() == want
