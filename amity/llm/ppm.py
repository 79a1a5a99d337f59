"""Language-model scores: prediction by partial matching, and a word baseline.

The model has all byte contexts up to five bytes long. Each context gives
the bytes seen after it their share of the counts, and leaves the rest (as many
counts as it has different followers) to the bytes it never saw; those are shared
out by the next shorter context, from which the bytes already covered are
excluded. The log probability of a text is the sum over its bytes and its end.

The baseline scores each word by its add-one smoothed frequency.

Both learn from counts over all training documents, and what they learn grows
with the corpus. The texts are dealt into chunks of some megabytes. A window (a context and
the byte after it) of a chunk is sent once, however often it occurs there, to the place of its branch:
that of the three bytes before the last one. Each of these branches of the trie is complete
in one place, which finds the chance of its windows, also of those never seen in training;
the contexts above the branches are few and known everywhere. The chances go back to
the chunks, where the texts are scored. Frequent words are looked up in a table whose size is bounded by the
share of the corpus that a word must have, and only the rare ones of each text are joined to theirs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.text import lower_words, stored

#: Marks the end of a text and fills the context at its start; no UTF-8 text holds it.
END = 255
#: Stands for the end of a text among the words.
END_WORD = b""
#: Bytes in the longest context.
ORDER = 5
#: Bytes of a context that name its branch; shorter contexts are known everywhere.
BRANCH = 3
MARKS = bytes([END] * ORDER)
#: A word is held in memory from this share of the corpus on.
WORD_SHARE = 2.0 ** -20
#: Words counted, bytes looked at at once in a task, and bytes in a chunk of texts; only a matter of memory.
WORDS_HELD = 300_000
PIECE = 1 << 22
CHUNK = 1 << 24


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts (A-Z in lower case) and their ends: the bytes before it and itself, as one number.

    Also gives how many of them each text has. Before a text stand as many end marks as a context is long.
    """
    own = [text.encode().lower() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(part for text in own for part in (MARKS, text, MARKS[:1])), dtype=np.uint8)
    sizes = np.array([len(text) + 1 for text in own], dtype=np.int64)
    code = data[ORDER:].astype(np.int64)
    for back in range(1, ORDER + 1):
        code |= data[ORDER - back:-back].astype(np.int64) << 8 * back
    inside = np.ones(len(code), dtype=bool)
    between = np.cumsum(sizes + ORDER)[:-1] - ORDER  # the marks before the next text
    inside[between[:, None] + np.arange(ORDER)] = False
    return code[inside], sizes


def encoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, in no order, and the place of each code among them."""
    found = pa.array(codes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def last_bytes(codes: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each window."""
    return codes & ((1 << 8 * size) - 1)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word``, and each ``short`` window of a branch's top, occurs where ``learned``.

    Short windows that only other texts hold have a count of zero.
    """
    schema = pa.schema([("word", pa.binary()), ("short", pa.int64()), ("n", pa.int64())])

    def count(batches):
        for words, learned, texts in _pieces(batches):
            codes, sizes = windows(texts)
            seen, place = encoded(last_bytes(codes, BRANCH).astype(np.int32))
            times = np.bincount(place[np.repeat(learned, sizes)], minlength=len(seen))
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(seen), pa.binary()), pa.array(seen, pa.int64()), pa.array(times, pa.int64())], schema=schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.binary()), pa.nulls(len(words), pa.int64()),
                 pa.array(words.values(), pa.int64())], schema=schema)

    return (docs.select("learned", "text").mapInArrow(count, "word binary, short long, n long")
            .groupBy("word", "short").agg(F.sum("n").alias("n")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Counter, list[bool], list[str | None]]]:
    """The words learned, and which texts are learned, of some texts at a time."""
    words, flags, texts, held = Counter(), [], [], 0
    for batch in batches:
        for learned, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if learned:
                words.update(lower_words(text))
                words[END_WORD] += 1
            flags.append(learned)
            texts.append(text)
            held += len(text or "") + 1
            if held >= PIECE or len(words) >= WORDS_HELD:
                yield words, flags, texts
                words, flags, texts, held = Counter(), [], [], 0
    if held:
        yield words, flags, texts


def added_context(keys: np.ndarray, n: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The chance of the last byte of each distinct key after the bytes before it.

    ``n`` counts each key, and ``below`` is its chance with one byte less in front.
    """
    context = np.unique(keys >> 8, return_inverse=True)[1]
    seen = n > 0
    kinds, covered = np.bincount(context, weights=seen), np.bincount(context, weights=below * seen)
    whole = np.bincount(context, weights=n) + kinds
    left = np.where(covered < 1, kinds / np.maximum(whole, 1) / np.maximum(1 - covered, 1e-300), 0.0)
    return np.where(seen, n / np.maximum(whole, 1)[context], np.where(kinds > 0, left, 1.0)[context] * below)


def chances(codes: np.ndarray, n: np.ndarray, sizes: range, keys: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The chance of each distinct window, one more byte of context at a time.

    ``sizes`` are the bytes of the windows to go through; the sorted ``keys``, one byte
    shorter than the first of them, have the chances ``below``.
    """
    for size in sizes:
        longer, place = np.unique(last_bytes(codes, size), return_inverse=True)
        below = below[np.searchsorted(keys, last_bytes(longer, size - 1))]
        keys, below = longer, added_context(longer, np.bincount(place, weights=n), below)
    return below[np.searchsorted(keys, codes)]


class Chunk:
    """The distinct windows of some texts, in the order in which they are dealt to ``n_places`` by their branch."""

    def __init__(self, texts: pa.ChunkedArray, n_places: int):
        #: Per piece of the texts: its distinct windows, the place of each window among them, and the windows per text.
        self.pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held, size = [], 0
        for text in texts:
            held.append(text.as_py())
            size += len(held[-1] or "") + 1
            if size >= PIECE:
                self._add(held)
                held, size = [], 0
        if held:
            self._add(held)
        self.codes = np.unique(np.concatenate([own for own, *_ in self.pieces]))
        mixed = (last_bytes(self.codes, BRANCH + 1) >> 8) * 2_654_435_761 & 0xFFFFFFFF
        places = mixed * n_places >> 32
        self.order = np.argsort(places, kind="stable")
        self.places, self.first = np.unique(places[self.order], return_index=True)

    def _add(self, texts: list[str | None]) -> None:
        codes, sizes = windows(texts)
        self.pieces.append((*encoded(codes), sizes))

    def times(self, learned: np.ndarray) -> np.ndarray:
        """How often each of ``codes`` occurs in the texts that are learned."""
        total, start = np.zeros(len(self.codes), dtype=np.int64), 0
        for own, place, sizes in self.pieces:
            taken = np.repeat(learned[start:start + len(sizes)], sizes)
            total[np.searchsorted(self.codes, own)] += np.bincount(place[taken], minlength=len(own))
            start += len(sizes)
        return total

    def sums(self, logs: np.ndarray) -> np.ndarray:
        """The sum over the windows of each text, from the ``logs`` of the windows as they were dealt."""
        by_code = np.empty(len(logs))
        by_code[self.order] = logs
        return np.concatenate([
            np.add.reduceat(by_code[np.searchsorted(self.codes, own)][place], np.cumsum(sizes) - sizes)
            for own, place, sizes in self.pieces])


def window_logs(docs: DataFrame, short: np.ndarray, short_chances: np.ndarray, n_places: int) -> DataFrame:
    """``chunk``, ``place`` and ``logs``: of the chances of those windows of a chunk that were dealt to the place."""
    dealt = pa.schema([("chunk", pa.int64()), ("place", pa.int64()),
                       ("windows", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
    schema = pa.schema([("chunk", pa.int64()), ("place", pa.int64()), ("logs", pa.list_(pa.float32()))])

    def count(texts: pa.Table) -> pa.Table:
        chunk = Chunk(texts.column("text"), n_places)
        times = chunk.times(texts.column("learned").to_numpy())
        ends = pa.array(np.append(chunk.first, len(chunk.codes)), pa.int32())
        own = [pa.ListArray.from_arrays(ends, pa.array(values[chunk.order], kind))
               for values, kind in ((chunk.codes, pa.int64()), (times, pa.int32()))]
        number = np.full(len(chunk.places), texts.column("chunk")[0].as_py())
        return pa.Table.from_arrays([pa.array(number), pa.array(chunk.places), *own], schema=dealt)

    def finish(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        lists = rows.column("windows").combine_chunks()
        codes, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        chance = chances(codes, np.bincount(place, weights=times), range(BRANCH + 1, ORDER + 2), short, short_chances)
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int32)
        logs = pa.ListArray.from_arrays(ends, pa.array(np.log10(chance).astype(np.float32)[place]))
        return pa.Table.from_arrays([rows.column("chunk"), rows.column("place"), logs], schema=schema)

    return (docs.groupBy("chunk").applyInArrow(count, "chunk long, place long, windows array<long>, times array<int>")
            .groupBy("place").applyInArrow(finish, "chunk long, place long, logs array<float>"))


def scored(docs: DataFrame, learn: Column) -> DataFrame:
    """Word and byte scores of every row of ``docs``, learned from the rows where ``learn`` is true.

    Gives ``doc_id``, ``learned``, ``n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``,
    both log10 probabilities of the whole text. A null text is an empty one: it
    has only an end. Repeated rows each get a row. Without training texts every
    byte is equally likely and no token is known.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    counts = stored(corpus_counts(docs))
    words = counts.where(F.col("word").isNotNull()).select("word", "n")
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = F.col("n") >= WORD_SHARE * n_train
    table = words.where(frequent).toArrow()
    known = dict(zip(table.column("word").to_pylist(), np.log10(table.column("n").to_numpy() + 1.0).tolist()))
    top = counts.where(F.col("short").isNotNull()).select("short", "n").toArrow().sort_by("short")
    short, times = (top.column(c).to_numpy() for c in ("short", "n"))
    # without any context, all 256 bytes are equally likely
    short_chances = chances(short, times, range(1, BRANCH + 1), np.zeros(1, np.int64), np.full(1, 1 / 256))
    n_bytes = docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    n_chunks = n_bytes // CHUNK + 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)))
    schema = pa.schema([("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("logs", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.binary()))])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = {name: [] for name in ("n_tokens", "n_known", "logs", "rare")}
        for text in texts.column("text"):
            tokens = [*lower_words(text.as_py()), END_WORD]
            own = [*map(known.get, tokens)]
            rare = [t for t, log in zip(tokens, own) if log is None]
            out["n_tokens"].append(len(tokens))
            out["n_known"].append(len(tokens) - len(rare))
            out["logs"].append(sum(filter(None, own)))
            out["rare"].append(rare)
        logs = found.sort_by("place").column("logs").combine_chunks().flatten().to_numpy()
        out["score"] = Chunk(texts.column("text"), n_chunks).sums(logs)
        return pa.Table.from_arrays([texts.column("doc_id").cast(pa.int64()), texts.column("learned"),
                                     *(pa.array(out[f.name], f.type) for f in list(schema)[2:])], schema=schema)

    logs = window_logs(docs, short, short_chances, n_chunks)
    parts = stored(docs.groupBy("chunk").cogroup(logs.groupBy("chunk")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, logs double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    own = ["n_tokens", "n_known", "logs", "score"]
    rare_words = (parts.select("row", F.explode("rare").alias("word"))
                  .join(words.where(~frequent), "word")
                  .groupBy("row").agg(F.count("n").alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    whole = (parts.select("row", "doc_id", "learned", *own)
             .unionByName(rare_words, allowMissingColumns=True)
             .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("learned").alias("learned"),
                                 *[F.sum(c).alias(c) for c in own]))
    share = float(np.log10(n_train + n_distinct + 1))
    return whole.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(share)).alias("base_score"), "score")
