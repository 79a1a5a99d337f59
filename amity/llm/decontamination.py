"""Find documents that hold benchmark items, also edited or paraphrased ones.

1. The trigrams of all items are counted in all documents. The rarer four fifths of
   an item's trigrams are its seeds, and a document that holds a seed is a candidate. A changed word
   breaks three trigrams at most, so a copy with up to a quarter of its words changed keeps a seed,
   whichever words they are.
2. Candidates are dropped where the words around that place cannot reach
   ``MIN_SCORE`` in any order; this loses no match.
3. The others are aligned with the item around that place (Smith-Waterman over
   words). The score is the share of the best possible alignment score; from
   ``MIN_SCORE`` on the document counts as contaminated.

The benchmark is the query set. It is read in blocks of at most
``BLOCK_BYTES`` of text and each block is counted and searched for in all documents where
they lie, so documents are never shuffled, and a task holds one block and one
batch of documents.

Words are compared in lower case without ASCII punctuation around them. Null
texts have no words. Items with fewer than ``SEED_WORDS`` words match nothing.
Repeated documents and items give one row per pair of rows, and an empty table gives none.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SEED_WORDS = 3
#: Share of an item's trigrams, the rarest first, that lead to it.
SEED_SHARE = 0.8
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_BYTES = 8 << 20
PUNCTUATION = string.punctuation.encode()
MATCHES = "array<struct<item_id: long, score: double, first_word: int, n_words: int>>"
#: Distinct spellings remembered at once; only a matter of memory.
REMEMBERED = 500_000


class WordNumbers(dict):
    """Number of each word as spelled in a text; -1 for words of no item."""

    def __init__(self, known: dict[bytes, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> int:
        number = self.known.get(word.strip(PUNCTUATION), -1)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = number
        return number

    def read(self, text: str | None) -> np.ndarray:
        tokens = text.lower().encode().split() if text else []
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score (linear gaps) and the passage position where it ends."""
    slope = -GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + slope) - slope
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


class ItemIndex:
    """The items of one block with the trigrams that lead to them."""

    def __init__(self, ids: list, texts: list):
        known: dict[bytes, int] = {}
        self.ids, self.items = [], []
        for item_id, text in zip(ids, texts):
            tokens = [w.strip(PUNCTUATION) for w in (text or "").lower().encode().split()]
            if len(tokens) >= SEED_WORDS:
                self.ids.append(item_id)
                self.items.append(np.array([known.setdefault(w, len(known)) for w in tokens]))
        self.known = known
        grams = [self.grams(item)[1] for item in self.items]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, int)
        self.gram = np.concatenate(grams) if grams else np.empty(0, int)
        self.keep(np.argsort(self.gram, kind="stable"))
        self.near = np.zeros(len(known) + 1, dtype=bool)  # the last one stands for words of no item

    def keep(self, entries: np.ndarray) -> None:
        """Keep only these trigrams of items, given in the order of their codes."""
        self.owner, self.place, self.gram = self.owner[entries], self.place[entries], self.gram[entries]
        self.distinct, self.first = np.unique(self.gram, return_index=True)
        self.size = np.diff(self.first, append=len(self.gram))

    def keep_seeds(self, counts: np.ndarray) -> None:
        """Keep the rarest trigrams of each item, by their ``counts`` in the order of ``distinct``."""
        count = np.repeat(counts, self.size)
        order = np.lexsort((self.place, count, self.owner))
        n_grams = np.bincount(self.owner, minlength=len(self.items))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
        self.keep(np.sort(order[rank < np.ceil(SEED_SHARE * np.repeat(n_grams, n_grams))]))

    def grams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the trigrams made only of words that items use."""
        code, known = numbers[:len(numbers) - SEED_WORDS + 1], None
        for step in range(SEED_WORDS):
            part = numbers[step:len(numbers) - SEED_WORDS + 1 + step]
            known = part >= 0 if known is None else known & (part >= 0)
            code = part if step == 0 else code * len(self.known) + part
        places = np.flatnonzero(known)
        return places, code[places]

    def found(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text and numbers (in ``distinct``) of the item trigrams there."""
        if len(numbers) < SEED_WORDS or not len(self.distinct):
            return np.empty(0, int), np.empty(0, int)
        places, codes = self.grams(numbers)
        at = np.minimum(np.searchsorted(self.distinct, codes), len(self.distinct) - 1)
        hit = self.distinct[at] == codes
        return places[hit], at[hit]

    def can_match(self, item: np.ndarray, passage: np.ndarray) -> bool:
        """Whether enough of the item's words occur in the passage for ``MIN_SCORE``."""
        self.near[passage] = True
        self.near[-1] = False
        shared = np.count_nonzero(self.near[item])
        self.near[passage] = False
        return shared >= MIN_SCORE * len(item)

    def matches(self, numbers: np.ndarray) -> list[dict]:
        """Items aligned with a text at ``MIN_SCORE`` or better, each at its best place."""
        places, hits = self.found(numbers)
        first, size = self.first[hits], self.size[hits]
        entry = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        owner, start = self.owner[entry], np.repeat(places, size) - self.place[entry]
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        out = []
        for own in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else []:
            k, begins = owner[own[0]], start[own]
            item = self.items[k]
            slack = len(item) // 2
            best = (0.0, 0, 0)
            for group in np.split(begins, np.flatnonzero(np.diff(begins) > slack) + 1):
                low = max(0, int(group[0]) - slack)
                high = int(group[-1]) + len(item) + slack
                if not self.can_match(item, numbers[low:high]):
                    continue
                score, end = align(item, numbers[low:high])
                best = max(best, (score / (MATCH * len(item)), -low, end))
            if best[0] >= MIN_SCORE:
                last = best[2] - best[1]
                begin = max(0, last - len(item))
                out.append({"item_id": self.ids[k], "score": best[0],
                            "first_word": begin, "n_words": last - begin})
        return out


def _trigram_counts(docs: DataFrame, index: ItemIndex) -> np.ndarray:
    """How often each trigram of the index occurs in all documents; tasks add up before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordNumbers(index.known), np.zeros(len(index.distinct), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, index.found(words.read(text))[1], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    sums = (docs.select("text").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(index.distinct), dtype=np.int64)
    counts[sums["gram"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _indexes(docs: DataFrame, benchmark: DataFrame, block_bytes: int) -> Iterator[ItemIndex]:
    """The benchmark block by block, each item with its seeds."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        rows = rows.sort_by([("item_id", "ascending"), ("text", "ascending")]).to_pydict()
        index = ItemIndex(rows["item_id"], rows["text"])
        index.keep_seeds(_trigram_counts(docs, index))
        yield index


def _matches(text: Column, index: ItemIndex) -> Column:
    numbers: list[WordNumbers] = []

    def run(texts: pa.Array) -> pa.Array:
        if not numbers:
            numbers.append(WordNumbers(index.known))
        return pa.array([index.matches(numbers[0].read(t)) for t in texts.to_pylist()],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                            ("first_word", pa.int32()), ("n_words", pa.int32())])))

    return F.arrow_udf(run, MATCHES)(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and the place of each benchmark item in a document."""
    found = docs.sparkSession.createDataFrame([], f"doc_id long, match {MATCHES[6:-1]}")
    for index in _indexes(docs, benchmark, block_bytes):
        found = found.unionAll(docs.select("doc_id", F.explode(_matches(F.col("text"), index))))
    return found.select("doc_id", "match.*")


def without_contaminated(docs: DataFrame, benchmark: DataFrame,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    clean = docs
    for index in _indexes(docs, benchmark, block_bytes):
        clean = clean.where(F.size(_matches(F.col("text"), index)) == 0)
    return clean
