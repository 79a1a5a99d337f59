"""Lexicon sentiment of cleaned message tokens.

Token i scores ``s_i = 0`` unless the lexicon gives it a valence ``v``;
then ``s_i = (v + sign(v) * sum of booster weights among the three
preceding tokens) * product of negator weights among them``. With
``S = sum(s_i)``: ``compound = S / sqrt(S^2 + 15)``; ``pos``, ``neg`` and
``neu`` are the shares of ``sum(s_i + 1)`` over positive tokens,
``sum(1 - s_i)`` over negative tokens and the count of zero tokens (the
method of Hutto and Gilbert, "VADER", ICWSM 2014). A message without tokens
scores zero.

The lexicon becomes a map that is evaluated once per query (a scalar
subquery) when it fits the map bound; each message is then scored in place
with higher-order array functions, without any shuffle. A larger lexicon is
joined instead: tokens are exploded with their positions, looked up by a
join, and the scores are aggregated per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from amity.operators import lexicon as lx
from amity.operators.messages import POSITION


def _token_score(entry: Column, preceding: Column) -> Column:
    boost = F.aggregate(preceding, F.lit(0.0), lambda acc, p: acc + F.coalesce(
        F.when(p["kind"] == "booster", p["weight"]), F.lit(0.0)))
    negate = F.aggregate(preceding, F.lit(1.0), lambda acc, p: acc * F.coalesce(
        F.when(p["kind"] == "negator", p["weight"]), F.lit(1.0)))
    valence = entry["weight"]
    return F.coalesce(F.when(entry["kind"] == "valence",
                             (valence + F.signum(valence) * boost) * negate), F.lit(0.0))


def _summary(scores: Column) -> list[Column]:
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    pos = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.when(s > 0, s + 1).otherwise(0.0))
    neg = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.when(s < 0, 1 - s).otherwise(0.0))
    neu = F.size(F.filter(scores, lambda s: s == 0)).cast("double")
    return _shares(total, pos, neg, neu)


def _shares(total: Column, pos: Column, neg: Column, neu: Column) -> list[Column]:
    mass = pos + neg + neu

    def share(part: Column) -> Column:
        return F.when(mass > 0, part / mass).otherwise(F.lit(0.0))

    return [share(neg).alias("neg"), share(neu).alias("neu"), share(pos).alias("pos"),
            F.when(mass > 0, total / F.sqrt(total * total + 15)).otherwise(F.lit(0.0))
            .alias("compound")]


def _scores_by_map(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    entries = cleaned.withColumn("_lexicon", lx.lexicon_map(lexicon)).withColumn(
        "_entries", F.transform("tokens", lambda t: F.try_element_at(F.col("_lexicon"), t)))
    scored = entries.withColumn("_scores", F.transform("_entries", lambda e, i: _token_score(
        e, F.slice("_entries", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))))))
    keep = [c for c in cleaned.columns if c != "tokens"]
    return scored.select(*keep, *_summary(F.col("_scores")))


def _scores_by_join(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    exploded = cleaned.select(*POSITION, F.posexplode("tokens").alias("pos", "token"))
    looked_up = exploded.join(lx.entries(lexicon), "token", "left")
    order = Window.partitionBy(*POSITION).orderBy("pos")
    previous = F.array_compact(F.array(*[F.lag("entry", k).over(order) for k in (3, 2, 1)]))
    per_token = looked_up.select(*POSITION, _token_score(F.col("entry"), previous).alias("s"))
    sums = per_token.groupBy(*POSITION).agg(
        F.sum("s").alias("_total"),
        F.sum(F.when(F.col("s") > 0, F.col("s") + 1).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(F.col("s") < 0, 1 - F.col("s")).otherwise(0.0)).alias("_neg"),
        F.sum(F.when(F.col("s") == 0, 1.0).otherwise(0.0)).alias("_neu"))
    keep = [c for c in cleaned.columns if c != "tokens"]
    return (cleaned.select(*keep).join(sums, POSITION, "left")
            .select(*keep, *_shares(*(F.coalesce(F.col(c), F.lit(0.0))
                                      for c in ("_total", "_pos", "_neg", "_neu")))))


def sentiment_scores(cleaned: DataFrame, lexicon: DataFrame, fits: bool | None = None) -> DataFrame:
    """``neg, neu, pos, compound`` of each message's cleaned ``tokens``.

    ``fits`` says whether the lexicon is within the map bound; it is checked
    here when not given.
    """
    if fits is None:
        fits = lx.fits_in_map(lexicon)
    return (_scores_by_map if fits else _scores_by_join)(cleaned, lexicon)


def sentiment_label(compound: Column, pos_cut: float = 0.3, neg_cut: float = -0.2) -> Column:
    """``Positive`` above ``pos_cut``, ``Negative`` below ``neg_cut``, else ``Neutral``."""
    return (F.when(compound > pos_cut, F.lit("Positive"))
            .when(compound < neg_cut, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))
