"""The best matches of every row among the rows of its group, compared block by block.

Both sides of a group are dealt into blocks of some hundred rows by a hash of their
ids. Each pair of blocks is one row of a join, compared as a whole, and gives at most
``k`` matches per query; only these are sorted. So no task holds a whole group,
however large, and no table has a row for every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Euclidean distances; equal vectors are exactly 0 apart."""
    return np.array([np.sqrt(np.square(candidates - query).sum(axis=1)) for query in queries])


def negative_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products with the sign turned, so that the largest comes first."""
    return -(queries @ candidates.T)


def _vectors(rows: pa.StructArray) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)


def _least(costs: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` least finite costs in order, ties by position."""
    near = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1]) if k < len(costs) else np.arange(len(costs))
    best = near[np.argsort(costs[near], kind="stable")[:k]]
    return best[costs[best] < np.inf]


def best_matches(queries: DataFrame, candidates: DataFrame, excluded: DataFrame, k: int,
                 cost: Callable[[np.ndarray, np.ndarray], np.ndarray], block_size: int = 512,
                 candidate_blocks: int = 8) -> DataFrame:
    """``(id, match, cost, rank)``: per query the ``k`` candidates of its group with the least cost.

    ``queries`` and ``candidates`` have ``id``, ``grouping`` and ``vector``, each id once;
    ``excluded`` has the pairs ``(id, match)`` that are no matches. Equal costs are ranked by
    ``match``. A query without a candidate gives no row. Candidates are compared ``candidate_blocks``
    blocks at a time, as every comparison leaves ``k`` rows per query to sort.
    """
    sizes = candidates.groupBy("grouping").agg(F.ceil(F.count(F.lit(1)) / (block_size * candidate_blocks)).cast("int").alias("blocks"))
    n_queries = F.ceil(F.lit(queries.count()) / block_size).cast("int")

    def dealt(column: str, blocks: Column) -> Column:
        return F.pmod(F.xxhash64(column), blocks).cast("int")

    placed = candidates.join(sizes, "grouping").select(
        "id", "grouping", "vector", "blocks", dealt("id", F.col("blocks")).alias("block"))
    right = placed.groupBy("grouping", "block").agg(F.collect_list(F.struct("id", "vector")).alias("candidates"))
    barred = (excluded.join(placed.select(F.col("id").alias("match"), "grouping", "block"), "match")
              .groupBy("id", "grouping", "block").agg(F.collect_set("match").alias("barred")))
    left = (queries.join(sizes, "grouping")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .join(barred, ["id", "grouping", "block"], "left")
            .groupBy("grouping", "block", dealt("id", n_queries).alias("part"))
            .agg(F.collect_list(F.struct("id", "vector", F.coalesce("barred", F.array().cast("array<bigint>"))
                                         .alias("barred"))).alias("queries")))
    schema = pa.schema([("id", pa.int64()), ("match", pa.int64()), ("cost", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch.column("queries"), batch.column("candidates")):
                some, others = some.values, others.values
                ids = others.field("id").to_numpy()
                order = np.argsort(ids)
                ids = ids[order]
                costs = cost(_vectors(some), _vectors(others)[order])
                own, found, least = [], [], []
                for query, barred, row in zip(some.field("id").to_pylist(), some.field("barred"), costs):
                    row[np.searchsorted(ids, barred.values.to_numpy())] = np.inf
                    best = _least(row, k)  # candidates are in order of their ids
                    own += [query] * len(best)
                    found.append(ids[best])
                    least.append(row[best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int64()), pa.array(np.concatenate(found)), pa.array(np.concatenate(least))],
                    schema=schema)

    order = Window.partitionBy("id").orderBy("cost", "match")
    return (left.join(right, ["grouping", "block"]).select("queries", "candidates")
            .mapInArrow(compare, "id bigint, match bigint, cost double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
