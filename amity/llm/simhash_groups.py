"""SimHash near-duplicate groups, found through Golay-code keys.

A text's fingerprint takes the majority of each bit over the 64-bit hashes of
its word shingles. Texts whose fingerprints differ in at most three bits are
linked, and groups are the connected components of those links.

Candidate search. The fingerprint is cut into segments of 22, 21 and 21 bits.
The perfect binary Golay code of length 23 maps every segment value to the one
code word within three bits, so values near each other mostly share its index.
Of two segment values that differ in one bit, one has even weight. A value of
even weight has its own index as key, one of odd weight the indices of all
values one bit away, so the two always share a key. Three errors over three
segments leave either one segment equal and another with at most one error, or
one error in each. Keys made of (segment, index of another) and of all three
indices therefore find every pair, and all pairs found are verified.

Only distinct fingerprints get keys, so exact copies cost nothing here. Keys
held by very many fingerprints are dealt out as pairs of blocks.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.components import components
from amity.llm.text import lower_words, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Generator polynomial of the Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: (first bit, bits) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that one task compares under one key; more are split into blocks.
BLOCK = 4096


def fingerprint_of(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; zero for a text without words."""
    tokens = lower_words(text)
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[start:start + 65536]],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(shingles)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint_of(t, width) for t in texts.to_pylist()], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return F.arrow_udf(run, "long")(text)


@functools.cache
def golay_index() -> np.ndarray:
    """For every 23-bit value, the index (high 12 bits) of the nearest code word."""
    code = np.zeros(1, dtype=np.uint32)
    for shift in range(12):
        code = np.concatenate([code, code ^ np.uint32(GOLAY_GENERATOR << shift)])
    bits = [np.uint32(1 << b) for b in range(23)]
    errors = [sum(e, np.uint32(0)) for n in range(4) for e in itertools.combinations(bits, n)]
    table = np.zeros(1 << 23, dtype=np.uint16)
    for error in errors:  # spheres of radius three around the code words fill the space
        table[code ^ error] = code >> 11
    return table


def segment_keys(prints: np.ndarray, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, code index) pairs, sorted by row: one for even weight, else one or more."""
    table = golay_index()
    value = ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.uint32)
    odd = np.flatnonzero(np.bitwise_count(value) & 1)
    even = np.flatnonzero(~np.bitwise_count(value) & 1)
    near = table[value[odd, None] ^ (np.uint32(1) << np.arange(width, dtype=np.uint32))]
    pairs = np.unique(np.concatenate([
        even * 4096 + table[value[even]], (odd[:, None] * 4096 + near).ravel()]))
    return pairs >> 12, pairs & 4095


def _combine(rows: np.ndarray, codes: np.ndarray, more_rows: np.ndarray, more_codes: np.ndarray):
    """Every combination of two keys of the same row; both inputs sorted by row."""
    start = np.searchsorted(more_rows, rows, "left")
    size = np.searchsorted(more_rows, rows, "right") - start
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(rows, size), np.repeat(codes, size) * 4096 + more_codes[np.repeat(start, size) + offset]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: two prints within three bits share at least one key."""
    coded = [segment_keys(prints, *segment) for segment in SEGMENTS]
    rows, keys = [], []
    for i, (first, width) in enumerate(SEGMENTS):
        equal = ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        for j in range(3):
            if i != j:
                row, code = coded[j]
                rows.append(row)
                keys.append(((i * 3 + j) << 40) + (equal[row] << 12) + code)
    row, code = _combine(*_combine(*coded[0], *coded[1]), *coded[2])
    return np.concatenate([*rows, row]), np.concatenate([*keys, code + (9 << 40)])


def link_group(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """(member, first member) for prints connected by steps of ``max_bits`` or fewer.

    Every print found is compared once with those not yet found, so a dense
    group is absorbed in few steps and never yields all its pairs.
    """
    found = []
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_prints = [root]
        while open_prints and len(rest):
            near = np.bitwise_count(rest ^ open_prints.pop()) <= max_bits
            if near.any():
                new = rest[near]
                rest = rest[~near]
                open_prints.extend(new)
                found.extend((member, root) for member in new)
    return found


def _links_of_sorted_rows(batches, max_bits: int):
    """Links within each (key, block) group of rows that arrive sorted by it."""
    def links(groups, prints):
        cuts = np.flatnonzero(np.any(groups[1:] != groups[:-1], axis=1)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(prints)]
        pairs = starts[ends - starts == 2]
        a, b = prints[pairs], prints[pairs + 1]
        close = np.bitwise_count(a ^ b) <= max_bits
        more = [link for s, e in zip(starts, ends) if e - s > 2 for link in link_group(prints[s:e], max_bits)]
        more = np.array(more, dtype=np.uint64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[b[close], more[:, 0]].view(np.int64)),
             pa.array(np.r_[a[close], more[:, 1]].view(np.int64))], names=["a", "b"])

    kept_groups, kept = np.empty((0, 2), dtype=np.int64), np.empty(0, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, block, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        groups = np.concatenate([kept_groups, np.stack([key, block], axis=1)])
        prints = np.concatenate([kept, prints.view(np.uint64)])
        last = len(groups) - np.argmax(np.any(groups[::-1] != groups[-1], axis=1)) \
            if np.any(groups[0] != groups[-1]) else 0
        kept_groups, kept = groups[last:], prints[last:]
        if last:
            yield links(groups[:last], prints[:last])
    if len(kept):
        yield links(kept_groups, kept)


def near_prints(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct prints within ``MAX_BITS`` bits."""
    def keys(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(own), 4096):
                part = own[start:start + 4096]
                row, key = candidate_keys(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(part[row].view(np.int64))], names=["key", "print"])

    keyed = prints.mapInArrow(keys, "key long, print long")
    large = (keyed.groupBy("key").count().where(F.col("count") > block)
             .select("key", F.ceil(F.col("count") / block).cast("long").alias("n_blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("n_blocks"))
    meets = F.when(F.col("n_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
                    lambda other: F.least(own, other) * F.col("n_blocks") + F.greatest(own, other)))
    dealt = keyed.join(large, "key", "left").select("key", F.explode(meets).alias("block"), "print")
    return (dealt.repartition("key", "block").sortWithinPartitions("key", "block", "print")
            .mapInArrow(lambda batches: _links_of_sorted_rows(batches, MAX_BITS), "a long, b long")
            .distinct())


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (least id of the group) of every row.

    Texts without words (null, empty or white space) have fingerprint zero and
    are linked like any other. A repeated row belongs to one group with its
    copies. Rows with a null ``doc_id`` take part, but never name a group that
    has a row with an id. An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("print")))
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_prints(firsts.select("print"))).toDF("print", "root")
    rooted = stored(firsts.join(roots, "print", "left")
                         .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = stored(rooted.join(least, "root").select("print", "component_id"))
    return prints.join(members, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document of each group that has the least ``doc_id``, with all its columns.

    Where different texts share a ``doc_id``, each is judged by its own group. Of rows
    that repeat both, one stays. Rows without an id cannot be told apart by it and all stay.
    """
    groups = stored(simhash_groups(docs))
    firsts = groups.where("doc_id = component_id").select(
        F.col("doc_id").alias("_first_id"), F.col("print").alias("_first_print")).distinct()
    repeated = (groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("_first_id")).count()
                .where("count > 1").select("_first_id"))
    named = F.col("doc_id") == F.col("_first_id")
    once = docs.join(firsts.join(repeated, "_first_id", "left_anti"), named, "left_semi")
    several = (docs.join(repeated, named, "left_semi").withColumn("_print", fingerprint(F.col("text")))
               .join(firsts, named & (F.col("_print") == F.col("_first_print")), "left_semi")
               .dropDuplicates(["doc_id", "_print"]).drop("_print"))
    return once.unionByName(several).unionByName(docs.where(F.col("doc_id").isNull()))
