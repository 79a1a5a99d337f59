"""Writers of job outputs: key/value text, single files, CSV and folders.

A job's outputs are written by Spark's own writers from every task; the
only exception is a deliberately single file, which shuffles into one
partition at the very end so the work before it stays parallel. Writers
never replace existing data: a target path that already exists is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def as_text(col: Column | str) -> Column:
    """Text form of a value: arrays comma-joined, other values cast."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def write_key_value(df: DataFrame, key: Column, value: Column, path: str,
                    sort: list[Column] | None = None) -> None:
    """Part files of ``key<TAB>value`` lines, optionally in a global order.

    A sorted write range-partitions the rows, so part files follow each
    other in that order.
    """
    lines = df.select(F.concat_ws("\t", key.cast("string"),
                                  F.coalesce(value.cast("string"), F.lit(""))).alias("value"),
                      *(sort or []))
    if sort:
        lines = lines.orderBy(*sort)
    lines.select("value").write.mode("errorifexists").text(path)


def write_single_file(df: DataFrame, path: str, line: Column) -> None:
    """One text part holding every line of a small result."""
    df.select(line.alias("value")).repartition(1).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Quoted CSV with a header line; ``single_file`` only for small results."""
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def write_partitioned(df: DataFrame, path: str, by: str, line: Column) -> None:
    """One folder of text part files per value of ``by``."""
    (df.select(line.alias("value"), by).repartition(by)
     .write.mode("errorifexists").partitionBy(by).text(path))


def write_table(df: DataFrame, path: str) -> None:
    """Parquet that other jobs can read back."""
    df.write.mode("errorifexists").parquet(path)
