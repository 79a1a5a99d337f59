"""Word counts, rankings and the bounded-memory frequent-word sketch."""

from __future__ import annotations

from collections import Counter

import pytest

from amity.operators import words
from amity.plans import text_jobs
from amity.plans.reference import reference_sql
from tests.helpers import assert_same, data_dir, duck


def test_single_space_split(spark):
    lines = spark.createDataFrame([(" a  b ",), ("",), ("  ",), ("A a,",), (None,), ("x\ty",)],
                                  "line string")
    got = {r.word: r.n for r in words.word_count(lines).collect()}
    assert got == {"a": 1, "b": 1, "A": 1, "a,": 1, "x\ty": 1}
    with_empty = {r.word: r.n for r in words.word_count(lines, keep_empty=True).collect()}
    assert with_empty[""] == 7


def test_ties_are_kept_at_the_cut(spark):
    scores = spark.createDataFrame(
        [("a", 9), ("b", 8), ("c", 8), ("d", 7), ("e", 6), ("f", 6), ("g", 5)],
        "word string, n long")
    got = sorted((r.word, r.rank) for r in words.top_n_with_ties(scores, 5).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 5), ("f", 5)]
    assert [r.word for r in words.top_k(scores, 5).collect()] == ["a", "b", "c", "d", "e"]


@pytest.mark.parametrize("job", ["word_count", "top_k_words", "top_n_with_ties"])
def test_word_jobs_match_reference_sql(spark, job):
    path = data_dir("sf0.01")
    assert_same(getattr(text_jobs, job)(spark, path), duck(path), reference_sql(job))


@pytest.mark.parametrize("phi,eps", [(0.001, 0.0001), (0.01, 0.005), (0.02, 0.01)])
def test_frequent_words_meet_their_guarantees(spark, phi, eps):
    lines = spark.read.parquet(f"{data_dir('sf0.1')}/text_lines.parquet").repartition(8)
    exact = Counter()
    for r in words.word_count(lines).collect():
        exact[r.word] = r.n
    total = sum(exact.values())
    got = {r.word: r.est_n for r in words.approx_top_words(lines, phi, eps).collect()}
    for word, n in exact.items():
        if n >= phi * total:
            assert word in got
        if n < (phi - eps) * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= eps * total


def test_task_summary_bounds_memory():
    import pandas as pd
    batches = [pd.DataFrame({"word": list("aaaaaaaaabbbbbbbbcccccccdddddd")}),
               pd.DataFrame({"word": list("eeeeeffffggghh")})]
    [summary] = list(words._summaries(3)(iter(batches)))
    assert len(summary) <= 3
    exact = {"a": 9, "b": 8, "c": 7, "d": 6, "e": 5, "f": 4, "g": 3, "h": 2}
    for w, c in zip(summary["word"], summary["counter"]):
        assert exact[w] - 44 / 4 <= c <= exact[w]


def test_keywords_of_small_documents(spark):
    lines = spark.createDataFrame(
        [(1, "The CAT, the cat"), (1, "sat"), (2, "the dog\u2019s bone"), (3, None), (4, "..."), (5, "the")],
        "doc_id long, line string")
    rows = [tuple(r) for r in words.document_keywords(lines, 2).orderBy("doc_id", "rank").collect()]
    assert rows == [(1, "cat", 2, 1, 2.197225, 1), (1, "sat", 1, 1, 1.098612, 2),
                    (2, "bone", 1, 1, 1.098612, 1), (2, "dog", 1, 1, 1.098612, 2)]
    assert words.document_keywords(lines.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_keywords_match_sql(spark, folder):
    assert_same(text_jobs.document_keywords(spark, data_dir(folder)), duck(data_dir(folder)),
                reference_sql("document_keywords"))
