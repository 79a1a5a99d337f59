"""Corpus jobs over the tables of one folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.llm import (
    bpe_stream, decontamination, line_quality, periodic_runs, ppm, raking, simhash_groups, token_alignment,
    token_files, toxicity, warc)
from amity.llm.text import held_out
from amity.tables import load


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the content verdict of every document."""
    docs = load(spark, data_dir, "documents")
    model = line_quality.train(docs, load(spark, data_dir, "labels"))
    return (docs.select("doc_id", line_quality.quality(F.col("text"), model).alias("quality"))
            .select("doc_id", "quality.*"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups.simhash_groups(load(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the alignment score and place."""
    return decontamination.contaminated_documents(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell, calibrated weight and sampling decision of every document."""
    return (raking.calibrated(load(spark, data_dir, "documents"))
            .select("row.doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled"))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list each one's place, size and checksum."""
    manifest = token_files.write_token_files(load(spark, data_dir, "documents"), default_tokenizer())
    return token_files.read_token_files(manifest)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return (docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from those outside the held-out fold."""
    fold = held_out(F.col("doc_id"), 7, 2)
    scored = ppm.scored(load(spark, data_dir, "documents"), ~fold)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, one gzip member each and equal pages once, and list the records read back."""
    written = warc.write_archives(load(spark, data_dir, "pages"))
    archives = warc.normalise(written, warc.repeated_payloads(written))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passage_report(docs: DataFrame) -> DataFrame:
    """Number, checksum and most repeated of the periodic runs of each text, and a checksum of the text without them."""
    found = docs.select("doc_id", periodic_runs.repeated_passages(F.col("text")).alias("found")).select(
        "doc_id", "found.*")
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of the token ids of every document, and of the text decoded from them."""
    tokenizer = default_tokenizer()
    encoded = load(spark, data_dir, "documents").select(
        "doc_id", bpe_stream.encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe_stream.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.aligned(load(spark, data_dir, "documents"), default_tokenizer(), pieces)
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_corpus_counts(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", checksum.alias("groups_sha256"), "links"))
