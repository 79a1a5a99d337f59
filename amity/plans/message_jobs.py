"""Message jobs over ``tweet_records`` and ``sentiment_lexicon``.

Batch jobs read the records as a table; stream jobs read the same folder as
a file stream, run until the available records are processed, and return
their final result read back from the output folder below the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity import tables
from amity.operators import lexicon as lx
from amity.operators import messages as msg
from amity.operators import sentiment as sent
from amity.session import scratch_path
from amity.streaming import messages as stream

DEFAULT_TERMS = ("#launch",)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "tweet_records")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "sentiment_lexicon")


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.read_records(spark, tables.stream_path(data_dir, "tweet_records"))


def _run(query) -> None:
    query.awaitTermination()


# ---------------------------------------------------------------- batch jobs

def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of every decoded message."""
    return msg.tokenize_messages(msg.decode_messages(_records(spark, data_dir)))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words, punctuation, retweet markers, links and mentions."""
    tokenized = msg.tokenize_messages(msg.decode_messages(_records(spark, data_dir)))
    return msg.clean_tokens(tokenized, lexicon=_lexicon(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = _lexicon(spark, data_dir)
    fits = lx.fits_in_map(lexicon)
    tokenized = msg.tokenize_messages(msg.decode_messages(_records(spark, data_dir)))
    cleaned = msg.clean_tokens(tokenized, lexicon=lexicon, fits=fits)
    return sent.sentiment_scores(cleaned, lexicon, fits=fits)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound sentiment of each message."""
    return _scores(spark, data_dir).select(*msg.POSITION, "neg", "neu", "pos", "compound")


def sentiment_labels(spark: SparkSession, data_dir: str, pos_cut: float = 0.3,
                     neg_cut: float = -0.2) -> DataFrame:
    """Positive, Negative or Neutral label of each message."""
    return _scores(spark, data_dir).select(
        *msg.POSITION, sent.sentiment_label(F.col("compound"), pos_cut, neg_cut)
        .alias("sentiment"))


# --------------------------------------------------------------- stream jobs

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages of the record stream (rejects written aside)."""
    out = scratch_path(spark, "decode")
    _run(stream.start_decode(_record_stream(spark, data_dir), out, f"{out}/_checkpoint",
                             once=True))
    return stream.read_messages(spark, out)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the stream that do not decode, with the reason."""
    out = scratch_path(spark, "rejects")
    _run(stream.start_rejects(_record_stream(spark, data_dir), out, f"{out}/_checkpoint",
                              once=True))
    return stream.read_rejects(spark, out)


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, scored and labelled messages of the record stream."""
    out = scratch_path(spark, "sentiment")
    _run(stream.start_sentiment(_record_stream(spark, data_dir), _lexicon(spark, data_dir),
                                out, f"{out}/_checkpoint", once=True))
    return stream.read_scored(spark, out)


def sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number of messages per sentiment label over the stream."""
    out = scratch_path(spark, "sentiment")
    _run(stream.start_sentiment(_record_stream(spark, data_dir), _lexicon(spark, data_dir),
                                out, f"{out}/_checkpoint", once=True))
    return stream.read_label_counts(spark, out)


def stream_topic_relay(spark: SparkSession, data_dir: str,
                       terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """Records forwarded unchanged because they carry a tracked hashtag."""
    out = scratch_path(spark, "relay")
    _run(stream.start_topic_relay(_record_stream(spark, data_dir), list(terms), f"{out}/data",
                                  f"{out}/_checkpoint", once=True))
    return stream.read_relay(spark, f"{out}/data")


def tracked_hashtag_counts(spark: SparkSession, data_dir: str,
                           terms: tuple[str, ...] = DEFAULT_TERMS) -> DataFrame:
    """Running number of messages carrying each tracked hashtag."""
    out = scratch_path(spark, "hashtags")
    _run(stream.start_hashtag_counts(_record_stream(spark, data_dir), list(terms),
                                     f"{out}/counts", f"{out}/_checkpoint", once=True))
    return stream.read_hashtag_counts(spark, f"{out}/counts", list(terms))


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of the stream per reason, to watch the feed's health."""
    return message_rejects(spark, data_dir).groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"))


def hashtag_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mood of messages about each hashtag changes from day to day."""
    out = scratch_path(spark, "moods")
    _run(stream.start_hashtag_log(_record_stream(spark, data_dir), out, f"{out}/_checkpoint",
                                  _lexicon(spark, data_dir), once=True))
    return msg.by_day_and_hashtag(stream.read_hashtag_log(spark, out))


def hashtag_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """When each hashtag was in use without a pause, and by how many messages."""
    out = scratch_path(spark, "bursts")
    _run(stream.start_hashtag_log(_record_stream(spark, data_dir), out, f"{out}/_checkpoint", once=True))
    return msg.hashtag_bursts(stream.read_hashtag_log(spark, out), gap_seconds)
