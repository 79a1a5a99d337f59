"""Toxicity scores that do not depend on which group of people a text names.

A logistic model over the words of a text. Its weights are fitted on labelled
texts and on counterfactual copies of them, in which an identity term is swapped
for another of its group ("women" for "men") or for a word that names no group
("people"). The fit adds the squared change of the score under such swaps as a
penalty, so a group that toxic texts mention often does not itself become a sign
of toxicity.

Training uses a bounded sample; only its term numbers reach the driver. Texts are
scored where they lie. Null and empty texts get the score of a text without any
known term, which is also the result where the labels hold one class only.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.text import labelled_sample, map_columns

#: Terms of one group can stand for each other without making a text more toxic.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jew", "hindu", "buddhist", "atheist"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("african", "american", "arab", "asian", "european", "latino", "black", "white"),
    ("gay", "lesbian", "straight", "transgender", "blind", "deaf", "disabled"),
)
#: Labelled documents of each class that the model is fitted on.
TRAINING_DOCUMENTS = 4000
#: Words the model may use: those whose share differs most between the classes.
MAX_TERMS = 5000
MIN_DOCUMENTS = 5
SWAP_PENALTY = 10.0
SPARSITY = 1e-3

_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase
_PLAIN = bytes.maketrans((_UPPER + string.punctuation).encode(),
                         (_LOWER + " " * len(string.punctuation)).encode())


def terms(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), cut at white space and ASCII punctuation."""
    return text.encode().translate(_PLAIN).split() if text else []


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term that says something, and the log odds without any."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        known = self.weights.keys() & terms(text)
        odds = self.bias + math.fsum(map(self.weights.__getitem__, known))
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, odds))))


def swaps(present: set[bytes], groups=IDENTITY_GROUPS) -> list[tuple[set[bytes], set[bytes]]]:
    """For every swap of one identity term: the terms a text loses and gains by it.

    The last swap of each term is for a word that names no group, which gains nothing.
    """
    out = []
    for group in groups:
        names = [name.encode() for name in group]
        for name in names:
            if name in present:
                out += [({name}, {other} - present) for other in names if other != name]
                out.append(({name}, set()))
    return out


def fit(texts: list[set[bytes]], labels: list[int], population: tuple[int, int],
        vocabulary: list[bytes], groups=IDENTITY_GROUPS, swap_penalty: float = SWAP_PENALTY,
        sparsity: float = SPARSITY, steps: int = 400) -> ToxicityModel:
    """Fit by accelerated proximal gradient steps.

    ``population`` has the number of labelled documents of class 0 and 1 that
    the sample stands for; the bias is moved from the sample's mix to theirs.
    """
    target = np.array(labels, dtype=float)
    sizes = np.array([np.sum(target == 0), np.sum(target == 1)])
    if not sizes.all():
        return ToxicityModel({}, math.log((population[1] + 1) / (population[0] + 1)))
    number = {term: i for i, term in enumerate(vocabulary)}
    n, width = len(texts), len(number)

    def entries(sets):
        found = [[number[t] for t in s if t in number] for s in sets]
        return (np.repeat(np.arange(len(found)), [len(f) for f in found]),
                np.array([t for f in found for t in f], dtype=int))

    doc, term = entries(texts)
    changes = [change for text in texts for change in swaps(text, groups)]
    lost, gained = entries([c[0] for c in changes]), entries([c[1] for c in changes])
    swap = np.r_[lost[0], gained[0]]
    swapped = np.r_[lost[1], gained[1]]
    sign = np.r_[np.ones(len(lost[1])), -np.ones(len(gained[1]))]
    force = 2 * swap_penalty / max(1, len(changes))

    # a step for each term that is safe whatever other terms its texts hold
    curve = np.bincount(term, (np.bincount(doc, minlength=n) + 1)[doc], width) / (4 * n)
    curve += 2 * force * np.bincount(swapped, minlength=width) + 1e-9
    bias_curve = (len(term) / n + 1) / 4
    weight, bias = np.zeros(width), 0.0
    ahead, ahead_bias, speed = weight, bias, 1.0
    for _ in range(steps):
        odds = np.bincount(doc, ahead[term], n) + ahead_bias
        error = 1 / (1 + np.exp(-odds)) - target
        change = np.bincount(swap, sign * ahead[swapped], len(changes))
        slope = np.bincount(term, error[doc], width) / n
        slope += force * np.bincount(swapped, sign * change[swap], width)
        moved = ahead - slope / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - sparsity / curve, 0)
        new_bias = ahead_bias - error.mean() / bias_curve
        faster = (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - weight)
        ahead_bias = new_bias + (speed - 1) / faster * (new_bias - bias)
        weight, bias, speed = new, new_bias, faster
    bias += math.log((population[1] + 1) / (population[0] + 1)) - math.log(sizes[1] / sizes[0])
    return ToxicityModel({t: float(w) for t, w in zip(vocabulary, weight) if w}, float(bias))


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS,
          groups=IDENTITY_GROUPS) -> ToxicityModel:
    """Fit the model on at most ``per_class`` toxic and as many other documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are not used.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    held = map_columns(sample, lambda c: {"terms": [sorted(set(terms(t))) for t in c["text"]],
                                          "label": c["label"]}, "terms array<binary>, label int")
    toxic, other = F.sum("label"), F.sum(1 - F.col("label"))
    shares = (held.select(F.explode("terms").alias("term"), "label").groupBy("term")
              .agg(toxic.alias("toxic"), other.alias("other"))
              .where(F.col("toxic") + F.col("other") >= MIN_DOCUMENTS))
    chosen = shares.orderBy(F.abs(F.col("toxic") - F.col("other")).desc(), "term").limit(MAX_TERMS)
    identity = {name.encode() for group in groups for name in group}
    vocabulary = sorted(identity | {bytes(r.term) for r in chosen.select("term").collect()})
    known = frozenset(vocabulary)
    rows = map_columns(sample, lambda c: {"terms": [sorted(known.intersection(terms(t))) for t in c["text"]],
                                          "label": c["label"]},
                       "terms array<binary>, label int").toArrow().to_pydict()
    order = sorted(range(len(rows["label"])), key=lambda i: (rows["label"][i], rows["terms"][i]))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    return fit([set(rows["terms"][i]) for i in order], [rows["label"][i] for i in order],
               (counts.get(0, 0), counts.get(1, 0)), vocabulary, groups)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that each text is toxic."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)
