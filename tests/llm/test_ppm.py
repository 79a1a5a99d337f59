import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from amity.llm import ppm

TEXTS = ["the cat sat on the mat", "the dog sat", "a cat, a dog", None, "", "Ünder thé mat"]


def chance(counts, context, byte, banned=frozenset()):
    """Brute-force probability of a byte: escape to shorter contexts, bytes already covered left out."""
    if context is None:
        return 1 / 256 / (1 - len(banned) / 256)
    after = counts[context]
    shorter = context[1:] if context else None
    if not after:
        return chance(counts, shorter, byte, banned)
    total = sum(after.values()) + len(after)

    def whole(b):
        if b in after:
            return after[b] / total
        return len(after) / total * chance(counts, shorter, b, frozenset(after))

    return whole(byte) / (1 - sum(whole(b) for b in banned)) if banned else whole(byte)


def test_scores_equal_brute_force(spark):
    counts = {}
    for text in TEXTS:
        data = b"\xff" * ppm.ORDER + (text or "").lower().encode() + b"\xff"
        for at in range(ppm.ORDER, len(data)):
            for size in range(ppm.ORDER + 1):
                counts.setdefault(data[at - size:at], Counter())[data[at]] += 1
    counts = type("Seen", (dict,), {"__missing__": lambda s, k: Counter()})(counts)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, "the hat"])], "doc_id long, text string")
    rows = {r.doc_id: r for r in ppm.scored(docs, F.col("doc_id") < len(TEXTS)).collect()}
    for i, text in enumerate([*TEXTS, "the hat"]):
        data = b"\xff" * ppm.ORDER + (text or "").lower().encode() + b"\xff"
        want = sum(math.log10(chance(counts, data[at - ppm.ORDER:at], data[at]))
                   for at in range(ppm.ORDER, len(data)))
        assert rows[i].score == pytest.approx(want, rel=1e-4)


def test_word_baseline_also_for_rare_words(spark, monkeypatch):
    monkeypatch.setattr(ppm, "WORD_SHARE", 0.1)  # most words are joined rather than looked up
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, "the new hat", "the new hat"])],
                                 "doc_id long, text string").withColumn("n", F.lit(1))
    rows = ppm.scored(docs, F.col("doc_id") < len(TEXTS)).collect()
    counts = Counter(w for t in TEXTS for w in [*(t or "").lower().replace("ü", "Ü").split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == 8
    for row in rows:
        text = [*TEXTS, "the new hat", "the new hat"][row.doc_id]
        tokens = [*(text or "").lower().replace("ü", "Ü").split(), ""]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(t in counts for t in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in ppm.scored(docs, F.lit(False)).collect()}
    assert rows[1].score == pytest.approx(3 * math.log10(1 / 256)) and rows[1].n_known == 0
    assert rows[None].n_tokens == 1
    assert ppm.scored(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("share", [2.0 ** -20, 0.01])  # with 0.01, most windows are joined rather than looked up
def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch, share):
    monkeypatch.setattr(ppm, "WINDOW_SHARE", share, raising=False)
    texts = ["ab cd " * 50_000, "quick zebra", "quick zebu"]  # the last one is not learned
    counts = {}
    for text in texts[:2]:
        data = b"\xff" * ppm.ORDER + text.encode() + b"\xff"
        for at in range(ppm.ORDER, len(data)):
            for size in range(ppm.ORDER + 1):
                counts.setdefault(data[at - size:at], Counter())[data[at]] += 1
    counts = type("Seen", (dict,), {"__missing__": lambda s, k: Counter()})(counts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in ppm.scored(docs, F.col("doc_id") < 2).collect()}
    for i in (1, 2):
        data = b"\xff" * ppm.ORDER + texts[i].encode() + b"\xff"
        want = sum(math.log10(chance(counts, data[at - ppm.ORDER:at], data[at])) for at in range(ppm.ORDER, len(data)))
        assert rows[i] == pytest.approx(want, rel=1e-4)


def test_windows_are_not_kept_for_each_text(spark):
    rng = random.Random(3)
    parts = [f"{rng.randrange(10 ** 6)}" for _ in range(300)]  # made-up words
    texts = [" ".join(rng.choices(parts, k=150)) for _ in range(1500)]
    folder = Path(spark.conf.get("spark.checkpoint.dir"))

    def stored() -> int:
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    before = stored()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ppm.scored(docs, F.col("doc_id") % 2 == 0).where("score < 0").count() == len(texts)
    assert stored() - before < sum(map(len, texts)) / 4
