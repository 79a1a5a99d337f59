"""How many different reviewers are reached, kept as summaries that can be added up.

A summary is a HyperLogLog sketch of reviewer ids. Sketches of the same place and
category merge into one without counting a reviewer twice, so new reviews are
summarised alone and stored beside the older summaries, and totals are merged from
what is stored. Storing the same reviews again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.operators.reviews import business_categories

#: Logarithm of the registers of a sketch: 16 KB at most, with a standard error of 0.8 %.
SKETCH_BITS = 14


def business_states(businesses: DataFrame) -> DataFrame:
    """``(business_id, state)``: each state that any address of a business names, once.

    A state stands before a five-digit code, as in ``Avon, OH 44011``; the last one of an address counts.
    """
    state = F.upper(F.regexp_extract("full_address", r"(?s)^.*, ([A-Za-z]{2}) [0-9]{5}", 1))
    return businesses.select("business_id", state.alias("state")).where(F.col("state") != "").distinct()


def reach_summaries(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(category, state, reviewers)``: a sketch of the reviewers of each category in each state.

    ``category`` or ``state`` is null for businesses that name none. Reviews become one sketch
    per business before they meet its categories, so a much reviewed business is one row in the
    join. Reviews of unknown businesses are left out.
    """
    places = (businesses.select("business_id").distinct()
              .join(business_categories(businesses), "business_id", "left")
              .join(business_states(businesses), "business_id", "left"))
    reviewers = reviews.groupBy("business_id").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("reviewers"))
    return (places.join(reviewers, "business_id").groupBy("category", "state")
            .agg(F.hll_union_agg("reviewers").alias("reviewers")))


def add_to_reach(reviews: DataFrame, businesses: DataFrame, path: str) -> None:
    """Summarise ``reviews`` and store the summaries beside those already at ``path``."""
    reach_summaries(reviews, businesses).write.mode("append").parquet(path)


def reviewer_reach(spark: SparkSession, path: str) -> DataFrame:
    """``(category, state, est_reviewers)`` from the summaries stored at ``path``.

    A null stands for all categories or all states, businesses that name none included.
    """
    stored = spark.read.schema("category string, state string, reviewers binary").parquet(path)
    totals = stored.cube("category", "state").agg(
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("est_reviewers"),
        F.grouping("category").alias("any_category"), F.grouping("state").alias("any_state"))
    return (totals.where((F.col("category").isNotNull() | (F.col("any_category") == 1))
                         & (F.col("state").isNotNull() | (F.col("any_state") == 1))
                         & F.col("est_reviewers").isNotNull() & (F.col("est_reviewers") > 0))
            .select("category", "state", "est_reviewers"))
