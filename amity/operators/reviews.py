"""Business-directory and review operators.

``businesses`` may hold exact copies and, for a few ids, a second row with a
different address; ``reviews`` may repeat rows and name businesses missing
from the directory. A handful of businesses carry a large share of all
reviews, so every per-business aggregate is pre-aggregated map-side before
its shuffle, and joins keyed by business id are left to adaptive execution,
which broadcasts a small side from its measured size or splits the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.operators.joins import salted_join
from amity.operators.numbering import dense_ids
from amity.operators.overlap import most_shared
from amity.session import written

DIRECTORY_COLUMNS = ["business_id", "full_address", "categories"]
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars"]


def business_directory(businesses: DataFrame) -> DataFrame:
    """Each distinct directory row once (two null categories are equal)."""
    return businesses.select(*DIRECTORY_COLUMNS).distinct()


def business_conflicts(businesses: DataFrame) -> DataFrame:
    """Ids with more than one directory row, with their number of versions."""
    versions = (businesses.groupBy(*DIRECTORY_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("business_id")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_versions"))
            .where(F.col("n_rows") > 1))


def reviews_with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join on business id; copies on either side multiply.

    The one join of raw reviews: a business holding a large share of them
    is salted across tasks (``salted_join``) rather than left to one task.
    """
    return (salted_join(reviews.select(*REVIEW_COLUMNS),
                        businesses.select(*DIRECTORY_COLUMNS), "business_id")
            .select(*REVIEW_COLUMNS, "full_address", "categories"))


def businesses_in_place(businesses: DataFrame, place: str) -> DataFrame:
    """Ids of the directory rows with an address containing ``place``.

    A literal, case-sensitive substring test: ``_`` and ``%`` are ordinary
    characters. The filter reaches the Parquet scan.
    """
    return (businesses.where(F.col("full_address").contains(place))
            .select("business_id"))


def reviews_in_place(reviews: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    """Every review row of a business located in ``place``, once each.

    A semi-join: however many directory rows match, a review appears once.
    The ids are not made distinct first, as adaptive execution then could not
    split the reviews of a hot business.
    """
    return reviews.join(businesses_in_place(businesses, place), "business_id", "left_semi")


def ratings_in_place(reviews: DataFrame, businesses: DataFrame,
                     place: str = "Stanford, CA") -> DataFrame:
    """``(user_id, stars)`` of each review of a business in ``place``."""
    return reviews_in_place(reviews, businesses, place).select("user_id", "stars")


def place_review_count(reviews: DataFrame, businesses: DataFrame,
                       place: str = "Stanford, CA") -> DataFrame:
    """One row: the number of reviews of businesses in ``place``."""
    return (reviews_in_place(reviews, businesses, place)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def place_star_histogram(reviews: DataFrame, businesses: DataFrame,
                         place: str = "Stanford, CA") -> DataFrame:
    """Reviews of businesses in ``place`` per stars value (null is a value)."""
    return (reviews_in_place(reviews, businesses, place)
            .groupBy("stars").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def place_top_reviewers(reviews: DataFrame, businesses: DataFrame, place: str = "Stanford, CA",
                        k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most reviews of businesses in ``place``, ties by id."""
    return (reviews_in_place(reviews, businesses, place)
            .groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_reviews"))
            .orderBy(F.desc("n_reviews"), "user_id").limit(k))


def business_categories(businesses: DataFrame) -> DataFrame:
    """``(business_id, category)``: each category that any row of a business names, once.

    ``categories`` is text such as ``List(Cafes, Food)``; other text names none.
    """
    names = F.split(F.regexp_extract("categories", r"(?s)^List\((.*)\)\z", 1), ",")
    return (businesses.select("business_id", F.explode(names).alias("category"))
            .select("business_id", F.btrim("category").alias("category"))
            .where(F.col("category") != "").distinct())


def category_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: businesses that name it, their starred reviews and the mean stars.

    Reviews are summed per business before they meet its categories, so a much
    reviewed business is one row in the join.
    """
    named = business_categories(businesses)
    stars = reviews.groupBy("business_id").agg(F.count("stars").alias("n"), F.sum("stars").alias("total"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    return (named.join(stars, "business_id", "left").groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_businesses"),
                 total.cast("bigint").alias("n_reviews"),
                 F.when(total > 0, F.sum("total") / total).alias("avg_rating")))


def business_average_ratings(reviews: DataFrame) -> DataFrame:
    """Per reviewed business id: non-null star count and mean stars."""
    return (reviews.groupBy("business_id")
            .agg(F.count("stars").cast("bigint").alias("n_reviews"),
                 F.avg("stars").alias("avg_rating")))


def top_rated_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directory rows with the highest mean stars.

    Reviews are aggregated to one row per business before the join, so the
    join handles one row per business rather than every review.
    """
    averages = (business_average_ratings(reviews)
                .where(F.col("n_reviews") > 0).select("business_id", "avg_rating"))
    candidates = business_directory(businesses).join(averages, "business_id")
    return (candidates
            .orderBy(F.desc("avg_rating"), F.asc_nulls_first("business_id"),
                     F.asc_nulls_first("full_address"), F.asc_nulls_first("categories"))
            .limit(k)
            .select(*DIRECTORY_COLUMNS, "avg_rating"))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows naming a business that is not in the directory."""
    return (reviews.select(*REVIEW_COLUMNS)
            .join(businesses.select("business_id"), "business_id", "left_anti")
            .select(*REVIEW_COLUMNS))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: review rows, rows with stars, and mean stars.

    The reviewer-side twin of ``business_average_ratings``; repeated rows
    count each time.
    """
    return (reviews.groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.count("stars").cast("bigint").alias("n_rated"),
                 F.avg("stars").alias("avg_stars")))


def shared_reviewer_pairs(reviews: DataFrame, block_size: int = 1024) -> DataFrame:
    """``(first_id, second_id)``, in order, once for each reviewer of both businesses.

    A reviewer's businesses are dealt into blocks of about ``block_size``, and each
    pair of blocks is a key of its own, so no key joins more than that many rows with as many.
    """
    reviewed = written(reviews.select("user_id", "business_id").dropna().distinct())
    blocks = written(reviewed.groupBy("user_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("blocks")))
    dealt = reviewed.join(blocks, "user_id").withColumn(
        "own", F.pmod(F.xxhash64("business_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("user_id", F.col("business_id").alias("first_id"), F.col("own").alias("x"), other.alias("y"))
    second = dealt.select("user_id", F.col("business_id").alias("second_id"), other.alias("x"), F.col("own").alias("y"))
    return (first.join(second, ["user_id", "x", "y"]).where(F.col("first_id") < F.col("second_id"))
            .select("first_id", "second_id"))


def also_reviewed(reviews: DataFrame, k: int = 10, block_size: int = 4096) -> DataFrame:
    """Per business, the ``k`` others that share most reviewers with it, ties by id.

    A reviewer counts once per business, however often and with whatever stars. Shared reviewers
    are counted in memory, block by block (``overlap.most_shared``), so no pair of businesses is shuffled
    unless it is among the best. Businesses are numbered in the order of their ids first.
    """
    reviewed = written(reviews.select("user_id", "business_id").dropna().distinct())
    businesses = dense_ids(reviewed, "business_id", in_order=True)
    links = written(reviewed.join(businesses.withColumnRenamed("_index", "id"), "business_id")
                    .join(dense_ids(reviewed, "user_id").withColumnRenamed("_index", "via"), "user_id").select("id", "via"))
    return (most_shared(links, k, block_size=block_size)
            .join(businesses.select(F.col("_index").alias("id"), "business_id"), "id")
            .join(businesses.select(F.col("_index").alias("match"), F.col("business_id").alias("also_id")), "match")
            .select("business_id", "also_id", F.col("n_shared").cast("bigint").alias("n_shared"), "rank"))
