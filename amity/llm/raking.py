"""Mix sources to target weights by iterative proportional fitting (raking).

Every document falls into a cell of source, language and topic. The tokens of
each cell are scaled until the source, language and topic totals all match
their targets; the ratio of new to old tokens is the weight of the cell's
documents. Documents are then sampled with probabilities proportional to the
weights.

Every category has a target of its own, however many there are. Up to
``HELD_CELLS`` cells are raked in memory; a larger table stays in Spark and is
raked by grouped sums and joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.text import stored
from amity.operators.joins import salted_join, within_rows

DIMENSIONS = ("source", "lang", "topic")
#: Cells raked in memory; only a matter of speed.
HELD_CELLS = 100_000
#: A target share is proportional to the present share to this power: 1 keeps
#: the mix, 0 makes all categories equal.
FLATTEN = 0.9
#: Share of the tokens that sets the sampling rate. The rest, with larger weights, is
#: drawn whole, so that a rare category does not lower the rate of all others.
BULK = 0.99
#: The first topic with one of its phrases in the lower-case text is taken.
TOPICS = {
    "licensing": ("licensed under", "copyright"),
    "credentials": ("token =", "password"),
    "contacts": ("@", " +1 ("),
    "tables": (" | ",),
}
GENERAL = "general"


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The topic of each text by its key phrases; ``general`` without any, also for null."""
    lower = F.lower(text)
    rule = F
    for name, phrases in topics.items():
        found = F.lit(False)
        for phrase in phrases:
            found = found | lower.contains(phrase)
        rule = rule.when(found, name)
    return rule.otherwise(GENERAL)


def _cells(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its cell and token count beside it."""
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic_of(F.col("text")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"))


def rake(tokens: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray],
         tolerance: float = 1e-9, max_rounds: int = 10_000) -> np.ndarray:
    """Scale the cells' ``tokens`` until the totals of every dimension match its targets.

    ``places[d]`` numbers each cell's category in dimension ``d``. Fitting ends
    when no total is off by more than ``tolerance``, or, where the filled cells
    cannot meet all targets at once, after ``max_rounds``.
    """
    mass = tokens / tokens.sum()
    for _ in range(max_rounds):
        off = 0.0
        for place, target in zip(places, targets):
            total = np.bincount(place, mass, len(target))
            off = max(off, float(np.abs(total - target).max()))
            mass = mass * np.divide(target, total, out=np.zeros_like(target), where=total > 0)[place]
        if off <= tolerance:
            break
    return mass * tokens.sum()


def _with_targets(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """The cells with the target share of their category in every dimension, as ``<dimension>_share``."""
    spark = cells.sparkSession
    for dimension in DIMENSIONS:
        present = cells.groupBy(dimension).agg(F.sum("n_tokens").alias("n")).where("n > 0")
        if targets.get(dimension):
            named = spark.createDataFrame([(k, float(v)) for k, v in targets[dimension].items()],
                                          f"{dimension} string, share double")
            present = present.join(named, dimension)
        else:
            present = present.withColumn("share", F.pow("n", F.lit(FLATTEN)))
        present = stored(present.select(dimension, "share"))
        total = present.agg(F.sum("share")).first()[0]
        if not total:
            raise ValueError(f"no document has a {dimension} with a target")
        cells = (cells.join(present, dimension, "left")
                 .withColumn(f"{dimension}_share", F.coalesce(F.col("share") / total, F.lit(0.0))).drop("share"))
    return stored(cells)


def _rake_in_memory(cells: DataFrame) -> DataFrame:
    table = cells.orderBy(*DIMENSIONS).toArrow()
    tokens = table.column("n_tokens").to_numpy().astype(float)
    places, wanted = [], []
    for dimension in DIMENSIONS:
        _, first, place = np.unique(np.array(table.column(dimension).to_pylist(), dtype=object),
                                    return_index=True, return_inverse=True)
        places.append(place)
        wanted.append(table.column(f"{dimension}_share").to_numpy()[first])
    weight = np.divide(rake(tokens, places, wanted), tokens, out=np.zeros_like(tokens), where=tokens > 0)
    return cells.sparkSession.createDataFrame(
        table.select([*DIMENSIONS, "n_tokens"]).append_column("weight", pa.array(weight)))


def _rake_in_spark(cells: DataFrame, total: int, tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """As ``rake``; also ends when a round brings the totals no closer to their targets."""
    cells = cells.withColumn("mass", F.col("n_tokens") / total)
    before = float("inf")
    for _ in range(max_rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension in DIMENSIONS:
            target = F.col(f"{dimension}_share")
            sums = cells.groupBy(dimension).agg(F.sum("mass").alias("sum"))
            cells = (cells.join(sums, dimension)
                     .withColumn("off", F.greatest("off", F.abs(F.col("sum") - target)))
                     .withColumn("mass", F.when(F.col("sum") > 0, F.col("mass") * target / F.col("sum"))
                                 .otherwise(0.0)).drop("sum"))
        cells = stored(cells)
        off = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if off <= tolerance or abs(before - off) <= tolerance / 10:
            break
        before = off
    weight = F.when(F.col("n_tokens") > 0, F.col("mass") * total / F.col("n_tokens")).otherwise(0.0)
    return cells.select(*DIMENSIONS, "n_tokens", weight.alias("weight"))


def _full_weight(weights: DataFrame) -> float:
    """The weight from which on documents are always drawn: ``BULK`` of the tokens weigh no more.

    Weights are grouped in steps of a sixteenth of a doubling, so few rows reach the driver.
    """
    steps = (weights.where("weight > 0 and n_tokens > 0").groupBy(F.floor(F.log2("weight") * 16).alias("step"))
             .agg(F.sum("n_tokens").alias("n"), F.max("weight").alias("top")).orderBy("step").toArrow())
    if not len(steps):
        return 1.0
    held = np.cumsum(steps.column("n").to_numpy())
    return float(steps.column("top")[int(np.searchsorted(held, BULK * held[-1]))].as_py())


def _cell_weights(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``weight`` and ``probability`` of every cell."""
    total, n_cells = cells.agg(F.sum("n_tokens"), F.count(F.lit(1))).first()
    if not total:
        return cells.select(*DIMENSIONS, F.lit(0.0).alias("weight"), F.lit(0.0).alias("probability"))
    cells = _with_targets(cells, targets)
    weights = _rake_in_memory(cells) if n_cells <= HELD_CELLS else _rake_in_spark(cells, total)
    probability = F.least(F.lit(1.0), F.col("weight") / _full_weight(weights))
    return weights.select(*DIMENSIONS, "weight", probability.alias("probability"))


def calibrated(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
               seed: int = 0) -> DataFrame:
    """``row`` (all columns of ``docs``), its cell, ``weight``, ``probability`` and ``sampled``.

    ``targets`` gives the wanted token share per category of a dimension.
    Categories that the documents lack are left out and the rest scaled to one;
    categories not named get nothing. Dimensions not named get flattened shares.
    A null source or language counts as the empty name. Texts without words
    carry no tokens; they get the weight of their cell, or zero where the whole
    cell has none. A document is drawn by a hash of its id (of its text where
    the id is null), so a rerun draws the same ones and repeated rows stay together.

    The few tokens with the largest weights (see ``BULK``) are all drawn. They may
    stay below their target in the sample, but cost no other document its place.
    """
    cells = _cells(docs)
    totals = stored(cells.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")))
    weights = _cell_weights(totals, targets or {})
    if within_rows(weights):
        found = cells.join(F.broadcast(weights), list(DIMENSIONS), "left")
    else:
        cell = F.struct(*DIMENSIONS).alias("cell")
        found = salted_join(cells.select("row", cell, "n_tokens"),
                            weights.select(cell, "weight", "probability"), "cell", "left")
    draw = F.xxhash64(F.coalesce(F.col("row.doc_id").cast("string"), F.col("row.text")), F.lit(seed))
    share = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    place = [F.col(d if d in found.columns else f"cell.{d}") for d in DIMENSIONS]
    return found.select("row", *place, "n_tokens", "weight", "probability",
                        (share < F.col("probability")).alias("sampled"))


def sample_to_targets(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                      seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs``, with their own columns."""
    return calibrated(docs, targets, seed).where("sampled").select("row.*")
