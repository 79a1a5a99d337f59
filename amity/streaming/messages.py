"""Structured Streaming jobs over message records.

Records are read from a Kafka topic or from a folder of files. A record
delivered twice keeps its position ``(kafka_partition, kafka_offset)``.
Decoding and scoring write every delivery and readers keep one row per
position, so these streams hold no state. The relay and the hashtag counts
first keep only the records with a tracked hashtag, then drop repeated
positions; their state grows with those records. No watermark is used: the
partitions of a topic do not advance together, and a watermark would drop the
first delivery of a slow one.

Per-message work that needs grouping (scoring tokens) runs in
``foreachBatch`` on each micro-batch as a static DataFrame. Every attempt at
a batch writes a new folder ``batch=<id>/attempt=<uuid>`` and nothing is
ever deleted; a batch replayed after a failure carries the same records, so
readers keep one row per record position and a replay adds nothing. The
checkpoint makes a restarted query resume where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.functions.text import hashtags, tokens
from amity.operators import lexicon as lx
from amity.operators import messages as msg
from amity.operators import sentiment as sent


def read_records(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 kafka_options: dict[str, str] | None = None) -> DataFrame:
    """A stream of records ``(value, topic, kafka_partition, kafka_offset, kafka_timestamp)``.

    ``fmt='kafka'`` subscribes with ``kafka_options`` (for example
    ``{"kafka.bootstrap.servers": ..., "subscribe": "tweets"}``) and needs
    the Spark Kafka connector on the classpath. Any file format reads the
    files of folder ``path`` (optionally only those matching ``file_glob``).
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(kafka_options or {})).load()
        return raw.select(F.col("value").cast("string").alias("value"), "topic",
                          F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_timestamp"))
    reader = spark.readStream.schema(msg.RECORD_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _tracked(records: DataFrame, terms: list[str]) -> DataFrame:
    """Valid records with a tracked hashtag, each position once."""
    valid = msg.classify_records(records).where(F.col("reason").isNull())
    return msg.carries_terms(valid, terms).dropDuplicates(msg.POSITION)


def _start(frame: DataFrame, checkpoint: str, handler, once: bool) -> StreamingQuery:
    writer = frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    frame.write.parquet(f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")


def start_rejects(records: DataFrame, out_dir: str, checkpoint: str,
                  once: bool = False) -> StreamingQuery:
    """Write only the records that do not decode, to ``<out>/rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(msg.rejected_records(msg.classify_records(batch)), f"{out_dir}/rejects", batch_id)
    return _start(records, checkpoint, handle, once)


def start_decode(records: DataFrame, out_dir: str, checkpoint: str,
                 once: bool = False) -> StreamingQuery:
    """Decode records into ``<out>/messages``; rejects go to ``<out>/rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = msg.classify_records(batch).persist()
        try:
            _write_batch(msg.decoded_messages(classified), f"{out_dir}/messages", batch_id)
            _write_batch(msg.rejected_records(classified), f"{out_dir}/rejects", batch_id)
        finally:
            classified.unpersist()
    return _start(records, checkpoint, handle, once)


def start_sentiment(records: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str,
                    pos_cut: float = 0.3, neg_cut: float = -0.2,
                    once: bool = False) -> StreamingQuery:
    """Score and label every message; write scores and rejects.

    ``<out>/scored`` holds one row per message and ``<out>/rejects`` the
    records that do not decode; the running count per label is read from
    the scored rows (``read_label_counts``). The static lexicon is cached
    once for the life of the stream.
    """
    lexicon = lexicon.persist()
    fits = lx.fits_in_map(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = msg.classify_records(batch).persist()
        try:
            scored = _scored(classified, lexicon, fits, pos_cut, neg_cut)
            _write_batch(scored.drop("created_at"), f"{out_dir}/scored", batch_id)
            _write_batch(msg.rejected_records(classified), f"{out_dir}/rejects", batch_id)
        finally:
            classified.unpersist()
    return _start(records, checkpoint, handle, once)


def _scored(classified: DataFrame, lexicon: DataFrame, fits: bool, pos_cut: float, neg_cut: float) -> DataFrame:
    """Scores and label of every valid record."""
    messages = classified.where(F.col("reason").isNull())
    cleaned = msg.clean_tokens(
        messages.select(*msg.POSITION, "text", "created_at", tokens(F.col("text")).alias("tokens")),
        lexicon=lexicon, fits=fits)
    return (sent.sentiment_scores(cleaned, lexicon, fits=fits)
            .withColumn("sentiment", sent.sentiment_label(F.col("compound"), pos_cut, neg_cut))
            .select(*msg.POSITION, "text", "neg", "neu", "pos", "compound", "sentiment", "created_at"))


def start_hashtag_log(records: DataFrame, out_dir: str, checkpoint: str, lexicon: DataFrame | None = None,
                      pos_cut: float = 0.3, neg_cut: float = -0.2, once: bool = False) -> StreamingQuery:
    """Write the hashtags and the time of every message that has any; with a lexicon also its mood.

    Reports by time are made from these rows when they are read, so a message counts for
    the time it was written at, however late it comes.
    """
    fits = lexicon is not None and lx.fits_in_map(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = msg.classify_records(batch).where(F.size(hashtags(F.col("text"))) > 0)
        mood = []
        if lexicon is not None:
            messages, mood = _scored(messages, lexicon, fits, pos_cut, neg_cut), ["compound", "sentiment"]
        _write_batch(messages.select(*msg.POSITION, "created_at", hashtags(F.col("text")).alias("hashtags"), *mood),
                     f"{out_dir}/tagged", batch_id)
    return _start(records, checkpoint, handle, once)


def start_topic_relay(records: DataFrame, terms: list[str], out_dir: str, checkpoint: str,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      once: bool = False) -> StreamingQuery:
    """Forward unchanged the records whose message carries a tracked hashtag.

    Writes ``(kafka_partition, kafka_offset, value)`` through a file sink,
    whose commit log makes each batch land exactly once; with
    ``fmt='kafka'`` the payloads are published to the topic named in
    ``options`` instead.
    """
    matching = _tracked(records, terms)
    if fmt == "kafka":
        out = matching.select(F.col("value"))
        writer = out.writeStream.format("kafka").options(**(options or {}))
    else:
        out = matching.select(*msg.POSITION, "value")
        writer = out.writeStream.format(fmt).option("path", out_dir)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def start_hashtag_counts(records: DataFrame, terms: list[str], out_dir: str, checkpoint: str,
                         once: bool = False) -> StreamingQuery:
    """Running number of messages per tracked hashtag, kept as streaming state.

    The aggregation state lives in the checkpoint, so a restart continues
    the counts; each batch writes the complete (small) count table into a
    new folder, and readers take the latest batch.
    """
    counts = msg.term_hits(_tracked(records, terms), terms).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_messages"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# --------------------------------------------------------------------------
# Reading the outputs back
# --------------------------------------------------------------------------

def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every written attempt under ``path`` with its ``batch`` number."""
    try:
        return spark.read.parquet(path).drop("attempt")
    except Exception as error:  # an output that no batch has written yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], f"{schema}, batch int")
        raise


def _one_per_record(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches, once per record position (replays add nothing)."""
    return _batches(spark, path, schema).drop("batch").dropDuplicates(msg.POSITION)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Decoded messages written by ``start_decode``, one per record."""
    return _one_per_record(
        spark, f"{out_dir}/messages",
        "kafka_partition int, kafka_offset bigint, message_id bigint, text string")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records written by a stream job, one per record."""
    return _one_per_record(
        spark, f"{out_dir}/rejects",
        "kafka_partition int, kafka_offset bigint, value string, reason string")


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored and labelled messages written by ``start_sentiment``, one per record."""
    return _one_per_record(
        spark, f"{out_dir}/scored",
        "kafka_partition int, kafka_offset bigint, text string, neg double, neu double, "
        "pos double, compound double, sentiment string")


def read_label_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages per label so far, counted over the scored messages."""
    return read_scored(spark, out_dir).groupBy("sentiment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_messages"))


def read_hashtag_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tagged messages written by ``start_hashtag_log``, one per record."""
    return _one_per_record(
        spark, f"{out_dir}/tagged",
        "kafka_partition int, kafka_offset bigint, created_at timestamp, hashtags array<string>, "
        "compound double, sentiment string")


def read_relay(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records forwarded by ``start_topic_relay`` (the file sink's committed output)."""
    try:
        return spark.read.parquet(out_dir)
    except Exception as error:  # nothing relayed yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], "kafka_partition int, kafka_offset bigint, value string")
        raise


def read_hashtag_counts(spark: SparkSession, out_dir: str, terms: list[str]) -> DataFrame:
    """Counts per tracked term from the latest batch, a term never seen counting 0."""
    tables = _batches(spark, out_dir, "term string, n_messages bigint")
    latest = tables.where(F.col("batch") == tables.agg(F.max("batch")).scalar())
    counts = latest.groupBy("term").agg(F.max("n_messages").alias("n_messages"))
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(term.lower() for term in terms)], "term string")
    return (wanted.join(counts, "term", "left")
            .select("term", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages")))
