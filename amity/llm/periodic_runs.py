"""Passages that repeat themselves over and over, found with an enhanced suffix array.

A run is a stretch of words in which words one period apart are identical, that no
neighbouring word extends. Within each interval of suffixes that share a prefix of
some depth, a suffix whose partner one depth further on lies in the same interval,
but goes on differently, begins a square: two equal halves that cannot be moved
to the right. Only suffixes outside the interval's largest child are tried, which
bounds the work by n log n. Moving a square to the left as far as it goes gives its run.
Suffixes are sorted by doubling and intervals read off the common prefixes; no tree is built.

Many texts are searched at once, as their words are numbered apart. A text is the
unit of work: each lies in one row. Null texts, and texts without a word, have no runs.
Repeated rows, other columns and empty tables need no care.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from amity.llm.text import words

#: A run has at least this many words and this many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words searched at once; only a matter of memory.
WORDS_HELD = 1 << 18

FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def ranks_of(symbols: np.ndarray, longest: int | None = None) -> list[np.ndarray]:
    """For 1, 2, 4, ... symbols from each place on: their order, equal for equal ones.

    Ends once all places differ, or beyond ``longest`` symbols. One more value, -1, stands for the end.
    """
    size, ranks = 1, [np.append(np.unique(symbols, return_inverse=True)[1], -1)]
    while ranks[-1].max() < len(symbols) - 1 and (longest is None or 2 * size <= longest):
        now = ranks[-1]
        then = np.full(len(symbols), -1)
        then[:max(0, len(symbols) - size)] = now[size:-1]
        both = now[:-1] * (len(symbols) + 1) + then + 1
        ranks.append(np.append(np.unique(both, return_inverse=True)[1], -1))
        size *= 2
    return ranks


def common_prefixes(suffixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order."""
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(len(left), dtype=np.int64)
    for power in reversed(range(len(ranks))):
        step = (ranks[power][left] == ranks[power][right]) * (1 << power)
        shared, left, right = shared + step, left + step, right + step
    return np.append(0, shared)


def intervals(shared: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Each interval of suffixes with a common prefix: its depth, and the places that bound its children."""
    open_intervals: list[tuple[int, list[int]]] = [(0, [0])]
    for at, depth in enumerate([*shared[1:].tolist(), 0], 1):
        first = at - 1
        while depth < open_intervals[-1][0]:
            below, bounds = open_intervals.pop()
            yield below, [*bounds, at]
            first = bounds[0]
        if depth > open_intervals[-1][0]:
            open_intervals.append((depth, [first, at]))
        elif depth:
            open_intervals[-1][1].append(at)


def squares(symbols: np.ndarray) -> np.ndarray:
    """``(period, start)`` of every square that cannot be moved to the right, in order."""
    ranks = ranks_of(symbols)
    order, n = ranks[-1][:-1], len(symbols)
    suffixes = np.argsort(order)
    tried = []
    for depth, bounds in intervals(common_prefixes(suffixes, ranks)):
        children = list(zip(bounds, bounds[1:]))
        children.remove(max(children, key=lambda child: child[1] - child[0]))
        tried += [(low, high, bounds[0], bounds[-1], depth) for low, high in children]
    if not tried:
        return np.empty((0, 2), dtype=np.int64)
    low, high, first, last, depth = np.array(tried, dtype=np.int64).T
    sizes = high - low
    first, last, depth = (np.repeat(column, sizes) for column in (first, last, depth))
    here = suffixes[np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)]
    found = []
    for partner in (here + depth, here - depth):
        rank = order[np.clip(partner, 0, n - 1)]
        inside = (partner >= 0) & (partner < n) & (first <= rank) & (rank < last)
        found.append(np.stack([depth[inside], np.minimum(here, partner)[inside]], axis=1))
    period, start = np.unique(np.concatenate(found), axis=0).T
    after = np.append(symbols, -1)
    stuck = after[start + period] != after[np.minimum(start + 2 * period, n)]
    return np.stack([period[stuck], start[stuck]], axis=1)


def agreement_before(symbols: np.ndarray, left: int, right: int) -> int:
    """How many symbols before ``left`` equal those before ``right``, which lies further on."""
    found, step = 0, 64
    while found < left:
        step = min(step, left - found)
        same = symbols[left - found - step:left - found] == symbols[right - found - step:right - found]
        if not same.all():
            return found + int(np.argmin(same[::-1]))
        found, step = found + step, 4 * step
    return found


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``min_length`` and ``MIN_PERIODS`` or more, sorted."""
    found = squares(symbols)
    period, start = found.T
    longer = (start > 0) & (symbols[start - 1] == symbols[start + period - 1]) if len(found) else []
    ending = defaultdict(list)
    for period, start in found[longer].tolist():
        end = start + 2 * period
        # a square of a multiple of a run's period, at the same end, is part of that run
        if not any(first <= start and period % known == 0 for first, known in ending[end]):
            ending[end].append((start - agreement_before(symbols, start, start + period), period))
    return sorted((first, end - first, period) for end, runs in ending.items() for first, period in runs
                  if end - first >= max(min_length, MIN_PERIODS * period))


def runs_of_each(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    symbols = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    symbols += owner * len(numbers)  # texts have no word in common, so nothing matches across them
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(symbols):
        return out
    # a run and itself one period on share two thirds of its length; texts without such a repeat have none
    ranks = ranks_of(symbols, longest=MIN_WORDS - MIN_WORDS // MIN_PERIODS)[-1][:-1]
    repeated = np.bincount(owner, weights=np.bincount(ranks)[ranks] > 1, minlength=len(texts)) > 0
    kept = repeated[owner]
    begins = np.cumsum(repeated * sizes) - repeated * sizes
    owner = owner[kept]
    for start, length, period in find_runs(symbols[kept]) if kept.any() else []:
        out[owner[start]].append((start - int(begins[owner[start]]), length, period))
    return out


def without_repeats(text: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        kept = np.ones(len(text), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        text = [text[i] for i in np.flatnonzero(kept)]
    return b" ".join(text).decode()


def repeated_passages(text: Column) -> Column:
    """Of each text: its runs by start and period, and its words with every run cut to one period."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    kind = to_arrow_type(StructType.fromDDL(FIELDS))

    def some(texts: list[list[bytes]]) -> list[dict]:
        return [{"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
                 "collapsed": without_repeats(text, runs)} for text, runs in zip(texts, runs_of_each(texts))]

    def search(column: pa.Array) -> pa.Array:
        out, held, size = [], [], 0
        for text in column:
            held.append(words(text.as_py()))
            size += len(held[-1])
            if size >= WORDS_HELD:
                out += some(held)
                held, size = [], 0
        return pa.array(out + some(held), kind)

    return F.arrow_udf(search, FIELDS)(text)
