"""Connected components of a link table, for any size of component.

Alternating star contractions: every node's links are moved to its smallest
neighbour until each component is one star. Rounds grow with the logarithm of
the longest chain. Each round is an aggregation with partial results before
the shuffle and a join against a written table, which adaptive execution can
split when one node holds very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from amity.llm.text import stored


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Move links (``a`` > ``b``) to the least neighbour, from larger or from smaller nodes."""
    if upward:
        near = links.select(F.col("b").alias("hub"), F.col("a").alias("end")).unionAll(
            links.select(F.col("a").alias("hub"), F.col("b").alias("end")))
    else:
        near = links.select(F.col("a").alias("hub"), F.col("b").alias("end"))
    least = stored(near.groupBy("hub").agg(F.least(F.min("end"), F.col("hub")).alias("least")))
    moved = near.join(least, "hub")
    if upward:
        moved = moved.where(F.col("end") > F.col("hub")).select(
            F.col("end").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("end").alias("a"), F.col("least").alias("b")).unionAll(
            least.select(F.col("hub").alias("a"), F.col("least").alias("b")))
    return stored(moved.where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it can reach) of every node in a link.

    ``links`` has two columns of one sortable type, in any order, repeats and
    self links allowed; links with a null end are ignored. Roots themselves
    are not listed, and an empty table gives an empty result.
    """
    first, second = links.columns
    links = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b")))
        .distinct())

    def settled(table: DataFrame) -> bool:
        """True when every larger node has one link and no root is itself linked onward."""
        twice = table.groupBy("a").count().where("count > 1")
        onward = table.join(table.select(F.col("a").alias("b")), "b", "left_semi")
        return twice.isEmpty() and onward.isEmpty()

    while not settled(links):
        links = _contract(_contract(links, upward=True), upward=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
