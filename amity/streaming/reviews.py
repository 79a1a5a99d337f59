"""A clean table of reviews that grows as new ones arrive.

Reviews are read as a stream. Each ``review_id`` is taken once, however often and in
whatever order it is delivered: the ids already taken are the state of the stream.
One file sink writes the usable reviews to ``status=accepted`` and the others, with the
reason, to ``status=quarantined``. Its commit log and the checkpoint make every
review land exactly once, also when the stream is stopped and started again.
The ids taken are kept on disk (RocksDB), as they grow with the table and would fill the memory of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.session import state_on_disk

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double"
UNKNOWN_BUSINESS, NO_STARS = "unknown_business", "no_stars"
#: Parts into which the reviews of one business are dealt for the directory lookup.
SALTS = 32


def read_review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the reviews in the Parquet files of ``path``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def judged_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``reviews`` with the ``reason`` why a review is unusable, or null.

    Stream plans aren't changed at run time, so the reviews of one business are dealt over
    ``SALTS`` keys from the start, and each known id is repeated as often.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    known = businesses.select("business_id").distinct().select("business_id", salts.alias("salt"), F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), UNKNOWN_BUSINESS)
              .when(F.col("stars").isNull() | F.isnan("stars"), NO_STARS))
    return (reviews.withColumn("salt", F.pmod(F.xxhash64("review_id"), F.lit(SALTS)).cast("int"))
            .join(known, ["business_id", "salt"], "left")
            .select("review_id", "user_id", "business_id", "stars", reason.alias("reason")))


def start_review_load(reviews: DataFrame, businesses: DataFrame, out_dir: str, checkpoint: str,
                      once: bool = False) -> StreamingQuery:
    """Add the reviews of a stream to the table at ``out_dir``; unusable ones are quarantined there.

    A review is judged by the directory as it is when the review arrives.
    """
    judged = judged_reviews(reviews.dropDuplicates(["review_id"]), businesses)
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    writer = (judged.withColumn("status", status).writeStream.format("parquet").partitionBy("status")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    with state_on_disk(reviews.sparkSession):
        return writer.start()


def read_loaded_reviews(spark: SparkSession, out_dir: str, status: str | None = None) -> DataFrame:
    """The reviews loaded so far: all of them, or only the ``accepted`` or the ``quarantined``."""
    loaded = spark.read.schema(f"{REVIEW_SCHEMA}, reason string, status string").parquet(out_dir)
    return (loaded if status is None else loaded.where(F.col("status") == status)).drop("status")
