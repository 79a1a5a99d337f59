"""Rebuild conversations from messages that quote each other.

Mail and forum messages repeat what they answer below quote marks ("> "), often
several levels deep. Each message is cut into passages: lines of one quote level
up to a blank line. A quoted passage is looked up, by a hash of its letters and
digits, among the passages that earlier messages wrote themselves; its original is
the latest of them. A message answers the original of its least deeply quoted
passage, of several the longest. Messages linked in this way form a conversation.

Everything runs as DataFrame functions. Common passages ("thank you") and very
long conversations are spread over tasks: passages are looked up in blocks of a
range-partitioned table, and conversations are never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from amity.llm.text import stored

#: Quote marks at the start of a line.
MARKS = r"^[ \t]*(?:>[ \t]?)+"
#: The line that mail programs put above a quote.
ATTRIBUTION = r"^On .{0,200}wrote:\s*$"


def _lines(text: Column) -> Column:
    """Level and content of every line."""
    def read(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.substring(line, F.length(marks) + 1, F.length(line)).alias("content"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), read)


def with_passages(messages: DataFrame) -> DataFrame:
    """``messages`` with their ``own_text`` (no quotes) and ``passages`` (level, size, hash)."""
    lines = F.col("_lines")
    own = F.array_join(F.transform(
        F.filter(lines, lambda line: (line["level"] == 0) & ~line["content"].rlike(ATTRIBUTION)),
        lambda line: line["content"]), "\n")
    plain = F.transform(lines, lambda line: F.struct(line["level"].alias("level"), F.when(
        line["content"].rlike(ATTRIBUTION), "").otherwise(
        F.regexp_replace(F.lower(line["content"]), r"[^\p{L}\p{N}]+", "")).alias("plain")))

    def follows(line: Column, before: Column) -> Column:
        """The line's letters and digits, after "|level:" where a passage begins."""
        same = (line["level"] == before["level"]) & (before["plain"] != "")
        return F.concat(F.when(same, "").otherwise(F.concat(F.lit("|"), line["level"], F.lit(":"))), line["plain"])

    before = F.concat(F.array(F.lit(None).cast("struct<level: int, plain: string>")),
                      F.slice("_plain", 1, F.size("_plain") - 1))

    def passage(part: Column) -> Column:
        letters = F.substring_index(part, ":", -1)
        return F.struct(F.substring_index(part, ":", 1).try_cast("int").alias("level"),
                        F.length(letters).alias("size"), F.xxhash64(letters).alias("hash"))

    parts = F.split(F.array_join(F.zip_with("_plain", before, follows), ""), r"\|")
    return (messages.withColumn("_lines", _lines(F.col("text"))).withColumn("_plain", plain)
            .withColumn("own_text", F.regexp_replace(own, r"^\s+|\s+$", ""))
            .withColumn("passages", F.filter(F.transform(parts, passage), lambda p: p["size"] > 0))
            .drop("_lines", "_plain"))


def answered(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one.

    ``messages`` has ``message_id``, ``sent_at`` and ``passages``.
    """
    # one time for each id, also where rows repeat it, so that answers never form a circle
    first = stored(messages.groupBy("message_id").agg(F.min("sent_at").alias("sent_at")))
    seen = (messages.drop("sent_at").join(first, "message_id")
            .select("message_id", "sent_at", F.explode("passages").alias("p"))
            .select("p.hash", "sent_at", "message_id", "p.level", "p.size").distinct())
    order = ["sent_at", "message_id", F.desc("level")]  # what a message quotes comes before what it writes
    blocks = stored(seen.repartitionByRange("hash", "sent_at", "message_id")
                    .withColumn("block", F.spark_partition_id()))
    writer = F.when(F.col("level") == 0, F.struct("sent_at", "message_id"))
    # a passage that fills several blocks takes along the last writer of the blocks before;
    # only passages at the ends of blocks do, so these are fewer than the blocks
    earlier = Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy("hash", "block").agg(F.max(writer).alias("last"))
               .select("hash", "block", F.max("last").over(earlier)["message_id"].alias("carried"))
               .where(F.col("carried").isNotNull()))
    so_far = Window.partitionBy("hash", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    original = F.last(F.when(F.col("level") == 0, F.col("message_id")), ignorenulls=True).over(so_far)
    found = (blocks.withColumn("near", original).where("level > 0")
             .join(F.broadcast(carried), ["hash", "block"], "left")
             .withColumn("parent_id", F.coalesce("near", "carried"))
             .where(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("message_id"))))
    return found.groupBy("message_id").agg(
        F.min_by("parent_id", F.struct("level", -F.col("size"), "hash")).alias("parent_id"))


def roots(links: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id``, first message (``root``) and ``depth`` of every answer.

    Each round doubles how far back messages look, so a chain of a thousand
    answers takes ten rounds. Messages that have reached their first one rest.
    """
    columns = ["message_id", "parent_id", "root", "depth"]
    looking = stored(links.select("message_id", "parent_id", F.col("parent_id").alias("root"),
                                  F.lit(1).cast("long").alias("depth")))
    arrived = looking.limit(0)
    while not looking.isEmpty():
        ahead = arrived.unionAll(looking).select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        looked = stored(looking.join(ahead, "root", "left").select(
            "message_id", "parent_id", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))
        arrived = arrived.unionAll(looked.where("not moved").select(columns))
        looking = looked.where("moved").select(columns)
    return arrived


def conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, in reply order within its conversation.

    ``messages`` has ``message_id``, ``sent_at`` (any type that sorts) and
    ``text``. Gives ``conversation_id`` (id of its first message), ``depth`` (answers between
    it and the first message), ``message_id``, ``parent_id``, ``sent_at`` and ``own_text``,
    sorted by conversation, depth and time, so every message stands after the one
    it answers.

    A message that quotes nothing, or nothing known, begins a conversation. Null
    texts are empty. Rows that share an id count as one message with all their
    passages, sent at their first time, and each is returned. Rows without an id are returned alone, with a null
    conversation. Other columns are not read.
    """
    read = stored(with_passages(messages.select("message_id", "sent_at", "text")).drop("text"))
    placed = roots(answered(read))
    return (read.drop("passages").join(placed, "message_id", "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "sent_at", "own_text")
            .orderBy("conversation_id", "depth", "sent_at", "message_id"))
