"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Default row bound for a lookup side that is shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
#: Bound on the text in such a side.
DEFAULT_BROADCAST_BYTES = 256 << 20


def within_rows(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of text.

    This is the bound for broadcasting it; beyond it callers join by a shuffle
    instead. Rows and bytes are summed where they lie.
    """
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(text, F.lit(0)).cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def attach_to_top(top: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner-join a top-k result (at most k rows) with a large dimension.

    The top-k side is bounded by k, so it is the side that is broadcast and
    the dimension is scanned once without a shuffle.
    """
    return dim.join(F.broadcast(top), on, "inner")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_share: float | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` when a few keys may hold much of ``big``.

    A key is hot when it holds more than ``hot_share`` of ``big``'s rows
    (default: one shuffle partition's fair share), so there are at most
    ``1 / hot_share`` hot keys and their list is safe to broadcast. A hot
    key's rows are spread by a hash of the whole row over as many salts as
    it has fair shares (a key with a third of the rows gets a third of the
    partitions); the matching rows of ``small`` are repeated once per salt.
    Every other key joins as usual. The counts are pre-aggregated before
    their shuffle. ``how`` is ``inner`` or ``left`` (``big`` on the left).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = hot_share if hot_share is not None else 1.0 / partitions
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    fair = F.lit(share) * counts.agg(F.sum("_n")).scalar()
    hot = (counts.where(F.col(key).isNotNull() & (F.col("_n") > fair))
           .select(key, F.ceil(F.col("_n") / fair).cast("int").alias("_salts")))
    salt = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_salts")),
                      F.lit(0)).cast("int")
    salted_big = big.join(F.broadcast(hot), key, "left").withColumn("_salt", salt)
    every_salt = F.when(F.col("_salts").isNotNull(),
                        F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    salted_small = (small.join(F.broadcast(hot), key, "left")
                    .withColumn("_salt", F.explode(every_salt)).drop("_salts"))
    return (salted_big.join(salted_small, [key, "_salt"], how)
            .drop("_salt", "_salts"))
