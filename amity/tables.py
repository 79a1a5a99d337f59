"""Loading the Parquet tables a job reads.

Each table is one Parquet file or folder ``<data_dir>/<name>.parquet``.
Reading only selects columns lazily, so Catalyst prunes the scan to the
columns a query uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "friend_lists", "user_profiles", "businesses", "reviews", "item_vectors",
    "movie_catalog", "movie_ratings", "glass_samples", "tweet_records",
    "sentiment_lexicon", "text_lines",
)


def table_path(data_dir: str, name: str) -> str:
    """The path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming the table, for file stream sources.

    A stream source needs a folder or a glob; the one-character class makes
    the path a glob that matches the table whether it is a single Parquet
    file or a folder of part files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> None:
    """Expose tables as temporary views so jobs can also be written in SQL."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
