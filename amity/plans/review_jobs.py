"""Business and review jobs over ``businesses`` and ``reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity import tables
from amity.operators import reach
from amity.operators import reviews as ops
from amity.session import scratch_path
from amity.streaming import reviews as stream


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "businesses")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "reviews")


def business_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory without exact repeats."""
    return ops.business_directory(_businesses(spark, data_dir))


def business_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids with more than one directory row."""
    return ops.business_conflicts(_businesses(spark, data_dir))


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review joined with the directory rows of its business."""
    return ops.reviews_with_business(_reviews(spark, data_dir), _businesses(spark, data_dir))


def ratings_in_place(spark: SparkSession, data_dir: str, place: str = "Stanford, CA") -> DataFrame:
    """Reviewer and stars of every review of a business in ``place``."""
    return ops.ratings_in_place(_reviews(spark, data_dir), _businesses(spark, data_dir), place)


def place_review_count(spark: SparkSession, data_dir: str,
                       place: str = "Stanford, CA") -> DataFrame:
    """Number of reviews of businesses in ``place``."""
    return ops.place_review_count(_reviews(spark, data_dir), _businesses(spark, data_dir), place)


def place_star_histogram(spark: SparkSession, data_dir: str,
                         place: str = "Stanford, CA") -> DataFrame:
    """Reviews of businesses in ``place`` per number of stars."""
    return ops.place_star_histogram(_reviews(spark, data_dir), _businesses(spark, data_dir),
                                    place)


def business_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean stars of every reviewed business."""
    return ops.business_average_ratings(_reviews(spark, data_dir))


def top_rated_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean stars."""
    return ops.top_rated_businesses(_reviews(spark, data_dir), _businesses(spark, data_dir), k)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of businesses missing from the directory."""
    return ops.orphan_reviews(_reviews(spark, data_dir), _businesses(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean stars of every reviewer."""
    return ops.reviewer_activity(_reviews(spark, data_dir))


def place_top_reviewers(spark: SparkSession, data_dir: str, place: str = "Stanford, CA",
                        k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most reviews of businesses in ``place``."""
    return ops.place_top_reviewers(_reviews(spark, data_dir), _businesses(spark, data_dir), place, k)


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars of every business category."""
    return ops.category_ratings(_reviews(spark, data_dir), _businesses(spark, data_dir))


def also_reviewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every business, the ``k`` others that share most reviewers with it."""
    return ops.also_reviewed(_reviews(spark, data_dir), k)


def reviewer_reach(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How many different reviewers each category reaches in each state and overall, estimated.

    The summaries of these reviews are added to those at ``path``; without it a new folder is begun.
    """
    path = path or scratch_path(spark, "reach")
    reach.add_to_reach(_reviews(spark, data_dir), _businesses(spark, data_dir), path)
    return reach.reviewer_reach(spark, path)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews taken from a stream once each, the unusable ones with the reason."""
    out = scratch_path(spark, "reviews")
    arriving = stream.read_review_stream(spark, tables.stream_path(data_dir, "reviews"))
    stream.start_review_load(arriving, _businesses(spark, data_dir), f"{out}/table", f"{out}/_checkpoint",
                             once=True).awaitTermination()
    return stream.read_loaded_reviews(spark, f"{out}/table")
