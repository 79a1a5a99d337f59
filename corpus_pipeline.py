"""From raw documents to token files, in five stages.

``STAGES`` lists the stages in order. Each is called with the session, the
documents its predecessor kept and the folder of the input tables, and its
result is written and read again before the next one starts, so a stage can be
rerun without those before it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.llm import decontamination, line_quality, raking, simhash_groups, token_files
from amity.llm.jobs import default_tokenizer
from amity.llm.text import stored
from amity.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules or are mostly boilerplate lines."""
    model = line_quality.train(docs, load(spark, data_dir, "labels"))
    return docs.where(line_quality.quality(F.col("text"), model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_groups.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return raking.sample_to_targets(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and list the place, size and checksum of each document."""
    return token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer()))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result of the last."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
