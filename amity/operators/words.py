"""Word counts, rankings and frequent words over lines of text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from amity.operators.joins import salted_join
from amity.session import written


def words(lines: DataFrame, line_col: str = "line", keep_empty: bool = False) -> DataFrame:
    """One row ``word`` per piece of each line split at every U+0020 space.

    Null lines give nothing. Empty pieces (leading, trailing or doubled
    spaces, empty lines) are dropped unless ``keep_empty``. Case,
    punctuation, tabs and other characters stay inside the word.
    """
    pieces = lines.where(F.col(line_col).isNotNull()).select(
        F.explode(F.split(F.col(line_col), " ", -1)).alias("word"))
    return pieces if keep_empty else pieces.where(F.col("word") != "")


def word_count(lines: DataFrame, line_col: str = "line", keep_empty: bool = False) -> DataFrame:
    """``(word, n)``: occurrences of every distinct word.

    Counted with a partial aggregate per task, so a very frequent word is
    combined before the shuffle rather than shipped once per occurrence.
    """
    return (words(lines, line_col, keep_empty).groupBy("word")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def top_k(scores: DataFrame, k: int = 10, key: str = "word", score: str = "n") -> DataFrame:
    """Exactly the ``k`` highest scores, ties cut by the key (code point order)."""
    return scores.orderBy(F.desc(score), F.asc(key)).limit(k)


def top_n_with_ties(scores: DataFrame, n: int = 5, key: str = "word",
                    score: str = "n") -> DataFrame:
    """Keys with rank at most ``n``, keeping every key tied at the cut.

    Rank is 1 plus the number of keys with a strictly greater score. The cut
    score is the lowest of the top ``n`` scores, found by a bounded top-k and
    applied as a scalar subquery, so the filter runs in parallel over all
    keys. Ranks come from the distinct kept scores (at most ``n`` of them).
    """
    cut = top_k(scores, n, key, score).agg(F.min(score)).scalar()
    kept = scores.where(F.col(score) >= cut)
    per_score = kept.groupBy(score).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        score, (F.coalesce(F.sum("_ties").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), score).select(key, score, "rank")


def _summaries(capacity: int):
    """Per-task Misra-Gries summaries of a ``word`` column, folded batch by batch.

    Each task emits at most ``capacity`` ``(word, counter)`` rows. The
    function is self-contained so it ships to Python workers by value.
    """
    def reduce_counters(counts: Counter) -> Counter:
        # subtract the (capacity + 1)-th largest counter and keep what stays positive
        if len(counts) <= capacity:
            return counts
        floor = sorted(counts.values(), reverse=True)[capacity]
        return Counter({w: c - floor for w, c in counts.items() if c > floor})

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: Counter = Counter()
        for batch in batches:
            counters.update(batch["word"].value_counts().to_dict())
            counters = reduce_counters(counters)
        yield pd.DataFrame({"word": list(counters.keys()),
                            "counter": list(counters.values())}, columns=["word", "counter"])
    return summarise


def approx_top_words(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001,
                     line_col: str = "line") -> DataFrame:
    """Words with count at least ``phi * N``, with counts within ``eps * N``.

    Each task keeps a Misra-Gries summary of at most ``ceil(1/eps)``
    counters, folded batch by batch, so its memory is bounded whatever the
    vocabulary. Summaries are merged by a grouped sum, which under-counts
    any word by at most ``eps * N`` in total (summaries are mergeable:
    Agarwal et al., "Mergeable Summaries", PODS 2012). A word is reported
    when its merged counter reaches ``(phi - eps) * N``: every word with
    true count ``>= phi * N`` qualifies and none below ``(phi - eps) * N``
    can. N, the exact number of words, is a JVM-side count.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    capacity = int(-(-1 // eps))
    pieces = words(lines, line_col)
    total = pieces.agg(F.count(F.lit(1))).scalar()
    summaries = pieces.mapInPandas(_summaries(capacity), "word string, counter long")
    merged = summaries.groupBy("word").agg(F.sum("counter").alias("est_n"))
    return (merged.where(F.col("est_n") >= F.lit(phi - eps) * total)
            .select("word", F.col("est_n").cast("bigint")))


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per ``doc_id``, the ``k`` words that set it apart: ``(doc_id, word, n, n_docs, score, rank)``.

    Words are runs of letters and digits, in lower case. The score is the count in the document
    times ``ln(N / n_docs)`` (tf-idf), where ``N`` documents have words and ``n_docs`` of them have this one;
    ties go to the first word. Words of all documents set none apart and are left out.

    Words are counted before they are shuffled, and a word that many documents have is dealt over
    tasks when it meets its ``n_docs``.
    """
    found = lines.select("doc_id", F.explode(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{Nd}]+"), 0)).alias("word"))
    counts = written(found.groupBy("doc_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    n_all = counts.select("doc_id").distinct().agg(F.count(F.lit(1))).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") < n_all)
    score = F.round(F.col("n") * F.log(n_all / F.col("n_docs")), 6)
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return (salted_join(counts, spread, "word").select("doc_id", "word", "n", "n_docs", score.alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
