import random

from pyspark.sql import functions as F

from amity.llm import jobs, periodic_runs

rng = random.Random(3)


def brute_force(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(min_length, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(n: int, kinds: int, longest: int) -> list[bytes]:
    """Random words, many of them in phrases said several times in a row."""
    words = []
    while len(words) < n:
        phrase = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, longest))]
        words += (phrase * rng.randrange(1, 8))[:rng.randrange(1, 90)]
    return words[:n]


def test_runs_equal_brute_force():
    for _ in range(150):
        texts = [made_up_words(rng.randrange(150), rng.choice([1, 2, 5]), rng.choice([4, 30])) for _ in range(12)]
        assert periodic_runs.runs_of_each(texts) == [brute_force(t, 24) for t in texts]


def test_long_text_of_one_word_and_long_period():
    phrase = [b"%d" % rng.randrange(4000) for _ in range(20_000)]
    assert periodic_runs.runs_of_each([[b"a"] * 100_000, phrase * 4]) == [[(0, 100_000, 1)], [(0, 80_000, 20_000)]]


def test_report_of_every_row(spark):
    texts = [None, "", " \n\t", "one", "say it again " * 9, "x " + "tick tock " * 20 + "y " + "a b c " * 8 + "z"]
    rows = [*enumerate(texts), (5, texts[5]), (None, "b " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clashing name"))
    report = {r.doc_id: r for r in jobs.passage_report(docs).collect()}
    assert jobs.passage_report(docs).count() == len(rows) and jobs.passage_report(docs.limit(0)).count() == 0
    assert all(report[i].n_runs == 0 and report[i].start is None for i in range(4))
    assert tuple(report[4])[1:6] == (1, 0, 27, 3, 9000)
    assert tuple(report[5])[1:6] == (2, 1, 40, 2, 20_000)
    collapsed = docs.select("doc_id", periodic_runs.repeated_passages(F.col("text"))["collapsed"].alias("c"))
    assert {r.doc_id: r.c for r in collapsed.collect()}[5] == "x tick tock y a b c z"
