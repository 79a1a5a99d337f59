"""Words of a text and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from amity.session import scratch_path


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8; none for null."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; other letters stay as they are."""
    return text.encode().lower().split() if text else []


def map_columns(df: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch: a dict of column lists in, another out."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            out = function(batch.to_pydict())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[field.name], field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def held_out(doc_id: Column, divisor: int, remainder: int) -> Column:
    """True for the fold of ids whose crc32 (of the id as text) leaves ``remainder``.

    Rows without an id belong to no fold and count as held out, so that
    nothing is learned from them.
    """
    fold = F.crc32(doc_id.cast("string").cast("binary")) % divisor == remainder
    return F.coalesce(fold, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each class.

    The documents with the smallest hash of their id are taken, so the sample
    is repeatable. Only their ids are broadcast: two times ``per_class`` rows.
    Rows with a null id or label are not used.
    """
    known = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("_id").isNotNull()))
    order = [F.xxhash64("_id"), "_id"]
    picked = [known.where(F.col("label") == value).dropDuplicates(["_id"])
              .orderBy(*order).limit(per_class) for value in (0, 1)]
    return (docs.select(F.col("doc_id").alias("_doc_id"), "text")
            .join(F.broadcast(picked[0].unionAll(picked[1])), F.col("_doc_id") == F.col("_id")).select("text", "label"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    Later branches and repeated attempts read the table instead of the steps
    before it, also after an executor is lost, and joins know its real size.
    The result is lazy, so the table stays until the shared folder is cleaned.
    """
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
