"""Quality rules: a linear-chain CRF marks each line as content or boilerplate.

Every document gets rule counts (symbols, repeated lines, repeated word
windows) and the share of its words that lie in content lines. The CRF has two
states; its line and transition weights are fitted on a bounded sample of
documents labelled good or bad, each line taking the label of its document.
Texts are scored where they lie: no shuffle, one pass, one text at a time.

Null and empty texts have no words and fail the rules. Repeated rows get equal
results. Only ``text`` is read, so other columns pass through untouched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.text import labelled_sample, map_columns, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Documents of each class that the line model is fitted on.
TRAINING_DOCUMENTS = 1500

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


def count_repeated_words(tokens: list[bytes], width: int = WINDOW) -> int:
    """Words covered by windows of ``width`` words that occur twice or more."""
    n = len(tokens) - width + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(t, len(index)) for t in tokens], dtype=np.uint64)
    code, size = ids, len(index)
    for step in range(1, width):
        if size * len(index) >= 2 ** 63:  # renumber the codes in use, so that they stay exact
            code = np.unique(code, return_inverse=True)[1].astype(np.uint64)
            size = int(code.max()) + 1
        code = code[:-1] * np.uint64(len(index)) + ids[step:]
        size *= len(index)
    order = np.argsort(code, kind="stable")
    same = code[order][1:] == code[order][:-1]
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def line_features(line: str, n_words: int, repeated: bool) -> list[float]:
    """What the line model sees of one line."""
    size = len(line)
    symbols = sum(map(line.count, SYMBOLS))
    return [
        1.0,
        min(symbols / n_words, 2.0),
        float("|" in line),
        float(line.isupper()),
        float(line.count("!") > 0.3 * n_words),
        float(repeated),
        float(line.rstrip()[-1:] in ".?:;\"')"),
        float(n_words < 4),
        min(math.log1p(n_words), 6.0) / 6.0,
        min(size / n_words, 40.0) / 40.0,
    ]


def read_lines(text: str | None) -> tuple[list[list[float]], list[int], int]:
    """Features and word counts of the lines that have words, and how many repeat."""
    seen: set[str] = set()
    features, sizes, n_repeated = [], [], 0
    for line in (text or "").split("\n"):
        n_words = len(words(line))
        if n_words:
            repeated = line in seen
            seen.add(line)
            n_repeated += repeated
            features.append(line_features(line, n_words, repeated))
            sizes.append(n_words)
    return features, sizes, n_repeated


@dataclass(frozen=True)
class LineModel:
    """Weights of the chain: ``line`` (features x 2 states) and ``step`` (2 x 2)."""

    line: np.ndarray
    step: np.ndarray

    def content(self, features: list[list[float]]) -> list[bool]:
        """The most likely states (Viterbi): True for content, also on a tie."""
        scores = (np.asarray(features) @ self.line).tolist()
        (bb, bc), (cb, cc) = self.step.tolist()
        bad, good = scores[0]
        back = []
        for next_bad, next_good in scores[1:]:
            from_good = (good + cb >= bad + bb, good + cc >= bad + bc)
            back.append(from_good)
            bad, good = (next_bad + max(good + cb, bad + bb), next_good + max(good + cc, bad + bc))
        state = good >= bad
        states = [state]
        for from_good in reversed(back):
            state = from_good[state]
            states.append(state)
        return states[::-1]


def fit_line_model(texts: list[list[list[float]]], labels: list[int],
                   steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood weights by forward-backward gradients (Adam steps).

    Documents advance together, one line at a time, longest first. Without
    documents of both classes all weights are zero: every line is content.
    """
    pairs = sorted(((t, y) for t, y in zip(texts, labels) if t), key=lambda p: -len(p[0]))
    n_features = len(line_features("a", 1, False))
    line, step = np.zeros((n_features, 2)), np.zeros((2, 2))
    if len({y for _, y in pairs}) < 2:
        return LineModel(line, step)
    gold = np.array([y for _, y in pairs])
    lengths = np.array([len(t) for t, _ in pairs])
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]
    blocks = [np.array([pairs[i][0][t] for i in range(n)]) for t, n in enumerate(active)]
    total = lengths.sum()
    moments = [np.zeros_like(line), np.zeros_like(step)], [np.zeros_like(line), np.zeros_like(step)]
    for k in range(1, steps + 1):
        emit = [b @ line for b in blocks]
        forward = [emit[0]]
        for e in emit[1:]:
            forward.append(e + np.logaddexp.reduce(forward[-1][:len(e), :, None] + step, axis=1))
        behind = np.zeros((len(pairs), 2))
        slope, slope_step = -decay * line, -decay * step
        for t in range(len(blocks) - 1, -1, -1):
            n = active[t]
            joint = forward[t] + behind[:n]
            log_z = np.logaddexp.reduce(joint, axis=1, keepdims=True)
            truth = np.eye(2)[gold[:n]]
            slope = slope + blocks[t].T @ (truth - np.exp(joint - log_z)) / total
            if t:
                ahead = (emit[t] + behind[:n])[:, None, :] + step
                both = np.exp(forward[t - 1][:n, :, None] + ahead - log_z[:, :, None])
                slope_step = slope_step + ((truth[:, :, None] * truth[:, None, :]) - both).sum(0) / total
                behind[:n] = np.logaddexp.reduce(ahead, axis=2)
        for w, g, m, v in zip((line, step), (slope, slope_step), *moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w += rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    return LineModel(line, step)


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on at most ``per_class`` good and as many bad documents."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    rows = map_columns(
        sample, lambda c: {"features": [read_lines(t)[0] for t in c["text"]], "label": c["label"]},
        "features array<array<double>>, label int").toArrow().to_pydict()
    order = sorted(range(len(rows["label"])), key=lambda i: (rows["label"][i], rows["features"][i]))
    return fit_line_model([rows["features"][i] for i in order], [rows["label"][i] for i in order])


def measure(text: str | None, model: LineModel) -> dict:
    """All fields of one text."""
    tokens = words(text)
    features, sizes, n_repeated_lines = read_lines(text)
    repeated = count_repeated_words(tokens)
    content = sum(n for n, good in zip(sizes, model.content(features)) if good) if features else 0
    share = content / len(tokens) if tokens else 0.0
    failed = len(tokens) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(tokens)
    return {
        "n_words": len(tokens),
        "word_chars": len(text) - sum(map(text.count, SPACES)) if text else 0,
        "n_symbols": sum(map(text.count, SYMBOLS)) if text else 0,
        "n_dup_lines": n_repeated_lines,
        "n_repeat_words": repeated,
        "content_share": share,
        "base_failed": failed,
        "kept": not failed and share >= MIN_CONTENT_SHARE,
    }


def quality(text: Column, model: LineModel) -> Column:
    """A struct of ``FIELDS`` for each text."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    kind = to_arrow_type(StructType.fromDDL(FIELDS))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((measure(t, model) for t in texts.to_pylist()), kind)

    return F.arrow_udf(score, FIELDS)(text)
