"""Message records: decoding, rejects, tokens and hashtags.

Records carry a JSON payload in ``value`` and their position
``(kafka_partition, kafka_offset)``, which identifies a message: a record
delivered twice has the same position and fields, and identical texts in
different records stay separate messages. JSON is parsed into Spark's
VARIANT type, which tells a null ``text`` from a missing one and a string
from any other JSON value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from amity.functions import text as tx
from amity.operators import lexicon as lx

POSITION = ["kafka_partition", "kafka_offset"]
RECORD_SCHEMA = ("value string, topic string, kafka_partition int, kafka_offset bigint, "
                 "kafka_timestamp timestamp")
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def unique_records(records: DataFrame) -> DataFrame:
    """One record per position (batch form; streams use a watermark)."""
    return records.dropDuplicates(POSITION)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``text``, ``message_id``, ``created_at`` and ``reason`` (null for valid records).

    ``reason`` is ``malformed`` when ``value`` is not a JSON object,
    ``null_text`` when ``text`` is present and null, and ``missing_text``
    when the key is absent or not a string. Of a repeated key the last value counts.
    """
    # the parsers ignore what follows a value, so it is read inside an object and inside an
    # array: text after the value breaks one or the other
    whole = (F.get_json_object(F.concat(F.lit('{"v":'), "value", F.lit("}")), "$").isNotNull()
             & F.get_json_object(F.concat(F.lit("["), "value", F.lit("]")), "$").isNotNull())
    fields = F.from_json("value", "text variant, id variant, created_at variant, _bad string",
                         {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"})
    is_object = whole & F.col("value").rlike(r"^[ \t\n\r]*\{")
    staged = records.withColumn("_json", F.when(is_object, fields))
    staged = staged.withColumn("_json", F.when(F.col("_json._bad").isNull(), F.col("_json")))
    text_value, id_value, made_value = (F.col(f"_json.{name}") for name in ("text", "id", "created_at"))
    text_type = F.schema_of_variant(text_value)
    made = F.when(F.schema_of_variant(made_value) == "STRING", F.variant_get(made_value, "$", "string"))
    reason = (F.when(F.col("_json").isNull(), F.lit("malformed"))
              .when(text_value.isNull(), F.lit("missing_text"))
              .when(F.is_variant_null(text_value), F.lit("null_text"))
              .when(text_type != "STRING", F.lit("missing_text")))
    return staged.select(
        "*",
        F.when(text_type == "STRING", F.variant_get(text_value, "$", "string")).alias("text"),
        F.when(F.schema_of_variant(id_value).isin(_INTEGER_TYPES),
               F.variant_get(id_value, "$", "bigint")).alias("message_id"),
        tx.message_time(made).alias("created_at"),
        reason.alias("reason"),
    ).drop("_json")


def decoded_messages(classified: DataFrame) -> DataFrame:
    """Valid records: ``(kafka_partition, kafka_offset, message_id, text)``."""
    return classified.where(F.col("reason").isNull()).select(*POSITION, "message_id", "text")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Invalid records: ``(kafka_partition, kafka_offset, value, reason)``."""
    return classified.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")


def decode_messages(records: DataFrame) -> DataFrame:
    """Valid messages of a record table, one per record position."""
    return decoded_messages(classify_records(unique_records(records)))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records of a record table that do not decode, one per position, with the reason."""
    return rejected_records(classify_records(unique_records(records)))


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """``(position, tokens)``: lower-cased word, mention, link and punctuation tokens."""
    return messages.select(*POSITION, tx.tokens(F.col("text")).alias("tokens"))


def stop_words(lexicon: DataFrame) -> DataFrame:
    """The ``stop`` tokens of a lexicon table."""
    return lexicon.where((F.col("kind") == "stop") & F.col("token").isNotNull()).select("token")


def _dropped(t):
    return (tx.is_single_punctuation(t) | (t == "rt") | t.contains("http") | t.startswith("@"))


def _clean_by_join(tokenized: DataFrame, stops: DataFrame) -> DataFrame:
    """Cleaning for a stop list too large to ship: explode, anti-join, regroup in order."""
    keep = [c for c in tokenized.columns if c != "tokens"]
    exploded = tokenized.select(*keep, F.posexplode_outer("tokens").alias("pos", "token"))
    kept = exploded.join(stops, "token", "left_anti")
    entry = F.when(F.col("token").isNotNull() & ~_dropped(F.col("token")),
                   F.struct("pos", "token"))
    regrouped = kept.groupBy(*keep).agg(F.array_sort(F.collect_list(entry)).alias("_kept"))
    return regrouped.select(*keep, F.transform("_kept", lambda e: e["token"]).alias("tokens"))


def clean_tokens(tokenized: DataFrame, stop_list: list | None = None,
                 lexicon: DataFrame | None = None, fits: bool | None = None) -> DataFrame:
    """Drop stop words, single punctuation marks, ``rt``, links and mentions.

    Stop words are given as a list, or are the ``stop`` entries of a
    lexicon. Within the lexicon's map bound (``fits``, checked here when not
    given) the stop words are one array evaluated once per query and applied
    to each token array in place; beyond it they are anti-joined against the
    exploded tokens. Order and repeats of the kept tokens are preserved
    either way.
    """
    if stop_list is not None:
        staged = tokenized.withColumn(
            "_stops", F.array(*[F.lit(w) for w in stop_list]).cast("array<string>"))
    elif lexicon is None:
        raise ValueError("give a stop list or a lexicon")
    else:
        if fits is None:
            fits = lx.fits_in_map(lexicon)
        if not fits:
            return _clean_by_join(tokenized, stop_words(lexicon).distinct())
        staged = tokenized.withColumn("_stops", lx.stop_array(lexicon))
    return staged.withColumn("tokens", F.filter("tokens", lambda t: ~(
        F.array_contains(F.col("_stops"), t) | _dropped(t)))).drop("_stops")


def carries_terms(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Messages whose text holds one of ``terms`` as a whole hashtag (any case)."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return messages.where(F.arrays_overlap(tx.hashtags(F.col("text")), wanted))


def term_hits(messages: DataFrame, terms: list[str]) -> DataFrame:
    """``(term)`` once per message and tracked term it carries."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return messages.select(F.explode(F.array_intersect(tx.hashtags(F.col("text")), wanted))
                           .alias("term"))


def by_day_and_hashtag(tagged: DataFrame) -> DataFrame:
    """Messages, labels and mean compound score per UTC day of writing and hashtag.

    ``tagged`` has one row per message with its ``hashtags``, ``created_at``,
    ``compound`` and ``sentiment``. Messages without a readable time have a null day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return (tagged.select(day.alias("day"), F.explode("hashtags").alias("hashtag"), "compound", "sentiment")
            .groupBy("day", "hashtag")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
                 F.count_if(F.col("sentiment") == "Negative").alias("n_negative"),
                 F.avg("compound").alias("mean_compound")))


def hashtag_bursts(tagged: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Longest runs of each hashtag's messages in which none comes more than the gap after the last.

    Messages within one stretch of time as long as the gap always belong together, so
    they are summed up before a hashtag's stretches are put in order: a hashtag in a third of
    all messages is a row per stretch. Messages without a readable time are left out.
    """
    gap = gap_seconds * 1_000_000
    stretches = (tagged.where(F.col("created_at").isNotNull())
                 .select(F.explode("hashtags").alias("hashtag"), F.unix_micros("created_at").alias("at"))
                 .groupBy("hashtag", F.floor(F.col("at") / gap).alias("stretch"))
                 .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("hashtag").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    return (stretches.withColumn("begins", begins.cast("int"))
            .withColumn("burst", F.sum("begins").over(order)).groupBy("hashtag", "burst")
            .agg(F.timestamp_micros(F.min("first")).alias("started_at"),
                 F.timestamp_micros(F.max("last")).alias("ended_at"), F.sum("n").alias("n_messages"))
            .drop("burst"))
