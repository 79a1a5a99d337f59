"""Word-count jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity import tables
from amity.operators import words as ops


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "text_lines").select("line")


def word_count(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """Occurrences of every word, split on single spaces."""
    return ops.word_count(_lines(spark, data_dir), keep_empty=keep_empty)


def top_k_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties cut by the word."""
    return ops.top_k(ops.word_count(_lines(spark, data_dir)), k)


def top_n_with_ties(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Words with the top ``n`` counts, every tie at the cut kept."""
    return ops.top_n_with_ties(ops.word_count(_lines(spark, data_dir)), n)


def approx_top_words(spark: SparkSession, data_dir: str, phi: float = 0.001,
                     eps: float = 0.0001) -> DataFrame:
    """Frequent words with approximate counts in bounded memory."""
    return ops.approx_top_words(_lines(spark, data_dir), phi, eps)


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every document, the ``k`` words that set it apart from the others."""
    return ops.document_keywords(tables.load(spark, data_dir, "text_lines"), k)
