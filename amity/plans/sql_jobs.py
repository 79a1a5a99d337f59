"""Jobs written in Spark SQL over temporary views of the tables.

The same results as the DataFrame jobs, for teams that maintain SQL: the
tables are registered as views named after them, and intermediate results
(``mutual_friend_counts``) are registered too so later queries can build on
them. The SQL text lives in ``spark_sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from amity import tables


def spark_sql_text(name: str, **params: int) -> str:
    """The Spark SQL text of job ``name`` with integer parameters filled in."""
    text = resources.files("amity.plans").joinpath("spark_sql", f"{name}.sql").read_text()
    return text.format(**{k: int(v) for k, v in params.items()})


def _views(spark: SparkSession, data_dir: str, *names: str) -> None:
    tables.register_views(spark, data_dir, names)


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-friend counts per edge, in SQL."""
    _views(spark, data_dir, "friend_lists")
    return spark.sql(spark_sql_text("mutual_friend_counts"))


def top_pairs_with_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top profiled pairs with names and streets, in SQL over a counts view."""
    mutual_friend_counts(spark, data_dir).createOrReplaceTempView("mutual_friend_counts")
    _views(spark, data_dir, "user_profiles")
    return spark.sql(spark_sql_text("top_pairs_with_profiles", k=k))


def top_rated_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Highest mean stars per directory row, in SQL."""
    _views(spark, data_dir, "businesses", "reviews")
    return spark.sql(spark_sql_text("top_rated_businesses", k=k))


def ratings_in_place(spark: SparkSession, data_dir: str, place: str = "Stanford, CA") -> DataFrame:
    """Reviewer and stars of every review of a business in ``place``, in SQL."""
    _views(spark, data_dir, "businesses", "reviews")
    return spark.sql(spark_sql_text("ratings_in_place"), args={"place": place})
