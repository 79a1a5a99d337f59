"""The sentiment lexicon as a lookup: a bounded map, or a table to join.

A lexicon of ``token, kind, weight`` rows is turned into a map evaluated
once per query (a scalar subquery), which every row's token array can read
in place. Whether that is safe is decided by a bounded count, done once and
passed to the steps that use the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from amity.operators.joins import within_rows

DEFAULT_MAP_ENTRIES = 200_000


def fits_in_map(lexicon: DataFrame, max_entries: int = DEFAULT_MAP_ENTRIES) -> bool:
    """True when the lexicon has at most ``max_entries`` rows."""
    return within_rows(lexicon, max_entries)


def entries(lexicon: DataFrame) -> DataFrame:
    """``(token, entry struct<kind, weight>)``, each token once.

    Of rows that repeat a token the first by kind and weight is used.
    """
    return (lexicon.where(F.col("token").isNotNull()).groupBy("token")
            .agg(F.min(F.struct("kind", "weight")).alias("entry")))


def lexicon_map(lexicon: DataFrame) -> Column:
    """``map<token, struct<kind, weight>>`` as a scalar subquery.

    Evaluated once per query, then read by every row.
    """
    return entries(lexicon).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "entry")))).scalar()


def stop_array(lexicon: DataFrame) -> Column:
    """The lexicon's ``stop`` tokens as one array, a scalar subquery."""
    stops = entries(lexicon).where(F.col("entry.kind") == "stop")
    return stops.agg(F.collect_set("token")).scalar()
