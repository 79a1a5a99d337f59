"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, a
group ends, and all tokens of a group are linked. Most groups are one token against
one, so the alignment compares whole stretches of ends at the current index shift,
doubling the stretch while they agree and taking the first difference where they don't; only the
group behind such a stretch is matched token by token, which gives the next shift.

Token ids can be carried over from one vocabulary to the other by the links most
common in a corpus: ``with_corpus_counts`` says how usual the links of each text are.

Texts that are null or empty, or that a tokenizer does not give back byte for byte,
have no tokens and no groups. Every row counts as a text of its own, also a repeated
one. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from amity.llm import bpe_stream
from amity.llm.text import stored

#: A link is looked up in every task if it has this share of all links; such links are few.
HELD_SHARE = 2.0 ** -20
#: Characters of text aligned at once; only a matter of memory.
CHARACTERS_HELD = 1 << 20
#: Bytes of ends, eight each, that are compared first.
FIRST_STRETCH = 128

LINKS = "array<struct<a: int, b: int, times: bigint>>"
FIELDS = f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links {LINKS}"


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before every common end, for 64-bit ends of the same bytes."""
    cuts, other_cuts = cuts_of(left, right)
    return cuts.tolist(), other_cuts.tolist()


def cuts_of(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``common_ends`` as arrays. Only the groups between equal stretches are gone through one by one."""
    # the last value differs, so no stretch that goes beyond the last token is equal
    left_bytes, right_bytes = np.append(left, -1).tobytes(), np.append(right, -2).tobytes()
    left_ends, right_ends = memoryview(left_bytes).cast("q"), memoryview(right_bytes).cast("q")
    number, n, i, shift = int.from_bytes, len(left), 0, 0
    starts, lasts, shifts = [], [], []
    while i < n:
        size = FIRST_STRETCH
        while True:
            at = 8 * i
            other = at + 8 * shift
            unlike = number(left_bytes[at:at + size], "little") ^ number(right_bytes[other:other + size], "little")
            if unlike:
                i += (unlike & -unlike).bit_length() - 1 >> 6  # the lowest bit that differs is in the first end that does
                break
            i += size >> 3
            size *= 2
        if i < n:
            starts.append(i)
            j = i + shift
            end, other_end = left_ends[i], right_ends[j]
            while end != other_end:
                if end < other_end:
                    i += 1
                    end = left_ends[i]
                else:
                    j += 1
                    other_end = right_ends[j]
            shift = j - i
            lasts.append(i)
            shifts.append(shift)
            i += 1
    inside, moved = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    inside[starts] += 1
    inside[lasts] -= 1
    moved[lasts] = np.diff(shifts, prepend=0)
    cuts = np.flatnonzero(np.cumsum(inside) == 0)
    return cuts + 1, cuts + np.cumsum(moved)[cuts] + 1


class Pair:
    """Two tokenizers over the same texts: byte-level BPE, and pieces that mark spaces."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.encoder = bpe_stream.encoder(byte_definition, special=False)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        a_bytes = self.encoder.vocabulary.token_bytes
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([*map(len, own)], dtype=np.int64) for own in (a_bytes, self.b_bytes))
        self.n_ids = max(len(a_bytes), len(self.b_bytes))
        self.signs = [f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)]

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a space and each text by both tokenizers; none unless both give the same bytes back.

        Byte-level tokens always do, as every byte has one.
        """
        none = np.empty(0, np.int64)
        encoded = self.encoder.encode_all(pa.array([" " + text if text else None for text in texts], pa.string()))
        for text, a in zip(texts, encoded):
            b = self.pieces.encode(text) if text else []  # adds the space itself
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                yield np.frombuffer(a.as_buffer(), "<u4").astype(np.int64), np.array(b, dtype=np.int64)
            else:
                yield none, none

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The ``FIELDS`` of the texts, which are laid end to end: each text's end is a common one."""
        ids = [*self.tokens(texts)]
        n_a, n_b = (np.array([len(own[side]) for own in ids], dtype=np.int64) for side in (0, 1))
        a, b = (np.concatenate(side) for side in zip(*ids))
        cuts, other_cuts = cuts_of(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        a_sizes, b_sizes = (np.diff(side, prepend=0).astype(np.int64) for side in (cuts, other_cuts))
        before = np.searchsorted(cuts, np.append(0, np.cumsum(n_a)), side="right")
        owner = np.repeat(np.arange(len(texts)), np.diff(before))
        n_links = np.zeros(len(texts), dtype=np.int64)
        np.add.at(n_links, owner, a_sizes * b_sizes)
        text, a_id, b_id, times = distinct_links(a, b, a_sizes, b_sizes, owner)
        links = pa.StructArray.from_arrays(
            [pa.array(a_id, pa.int32()), pa.array(b_id, pa.int32()), pa.array(times)], ["a", "b", "times"])
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(before)), pa.array(n_links),
                pa.array(self.described(a, b, a_sizes, b_sizes, np.cumsum(n_a + n_b)), pa.string()),
                pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), links)]

    def described(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray,
                  ends: np.ndarray) -> list[str]:
        """The groups of each text: ids of one side by commas, a bar, those of the other; semicolons between groups.

        ``ends`` counts the tokens of both sides up to the end of each text.
        """
        bars, semicolons = np.cumsum(a_sizes) + np.cumsum(b_sizes) - b_sizes, np.cumsum(a_sizes + b_sizes)
        place = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        other = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[place], codes[other] = a, b
        codes[bars - 1] += self.n_ids
        codes[semicolons - 1] += 2 * self.n_ids
        signs = [*map(self.signs.__getitem__, codes.tolist())]
        return ["".join(signs[start:end])[:-1] for start, end in zip([0, *ends.tolist()], ends.tolist())]


def added_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def distinct_links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray,
                   owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, both ids and number of occurrences of every distinct link, from the ids and sizes of all groups.

    Within a group each id is taken once with its number, so a long group of equal tokens stays small.
    """
    n_a, n_b = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    numbers = np.arange(len(owner))
    (a_keys, a_times), (b_keys, b_times) = (
        added_up(np.repeat(numbers, sizes) * n + ids, np.ones(len(ids), dtype=np.int64))
        for ids, sizes, n in ((a, a_sizes, n_a), (b, b_sizes, n_b)))
    group = a_keys // n_a
    partners = np.bincount(b_keys // n_b, minlength=len(owner)).astype(np.int64)
    first = (np.cumsum(partners) - partners)[group]
    partners = partners[group]
    left = np.repeat(np.arange(len(group)), partners)
    right = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
    keys, times = added_up((owner[group[left]] * n_a + a_keys[left] % n_a) * n_b + b_keys[right] % n_b,
                           a_times[left] * b_times[right])
    return keys // n_b // n_a, keys // n_b % n_a, keys % n_b, times


@functools.lru_cache(maxsize=1)
def tokenizers(byte_definition: str, piece_model: bytes) -> Pair:
    """One pair per worker process."""
    return Pair(byte_definition, piece_model)


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``doc_id``, sizes, groups and links of each text, by a byte-level BPE file and a sentencepiece model file."""
    definition = bpe_stream.read_definition(byte_tokenizer)
    with open(piece_tokenizer, "rb") as file:
        model = file.read()
    fields = f"doc_id bigint, {FIELDS}"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(definition, model)
        for batch in batches:
            names, held, size, start = batch.column(0), [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= CHARACTERS_HELD or i == len(names):
                    yield pa.RecordBatch.from_arrays([names[start:i], *pair.align(held)], schema=schema)
                    held, size, start = [], 0, i

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """``aligned``, without its ``links``, and with ``n_best`` and ``count_sum``.

    The count of a link is the number of texts that hold it. ``count_sum`` adds the
    counts of a text's links up, and ``n_best`` is how many of them have the highest
    count of all links of their first id. Common links are looked up where the texts
    lie; a rare one has few texts, so no key of the join behind them is large.
    """
    texts = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = texts.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    known = stored(counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best")))
    total = known.agg(F.sum("n")).first()[0] or 0
    held = F.broadcast(known.where(F.col("n") >= HELD_SHARE * total))
    others = links.join(held.select("a", "b"), ["a", "b"], "left_anti")
    found = [links.join(held, ["a", "b"]), others.join(known.where(F.col("n") < HELD_SHARE * total), ["a", "b"])]
    sums = [part.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("times")).alias("count_sum")) for part in found]
    whole = sums[0].unionAll(sums[1]).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (texts.drop("links").join(whole, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
