import random

import numpy as np
import pytest
import xxhash

from amity.llm import simhash_groups as groups
from amity.llm.components import components

rng = random.Random(5)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "A b c d b c d É".replace("A", "a").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert groups.fingerprint_of("A b\tc d\nb c d É") == want
    assert groups.fingerprint_of("One") == xxhash.xxh64_intdigest(b"one", 42)
    assert groups.fingerprint_of(None) == groups.fingerprint_of(" \n") == 0


def test_prints_within_three_bits_always_share_a_key():
    base = np.array([rng.getrandbits(64) for _ in range(1500)], dtype=np.uint64)
    near = base.copy()
    for i in range(len(near)):
        for bit in rng.sample(range(64), 1 + i % 3):
            near[i] ^= np.uint64(1 << bit)
    keys = [set() for _ in range(2 * len(base))]
    for row, key in zip(*groups.candidate_keys(np.concatenate([base, near]))):
        keys[row].add(int(key))
    assert all(keys[i] & keys[i + len(base)] for i in range(len(base)))


def brute_force(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_equal_brute_force(spark):
    # made-up texts: copies, copies with a word changed, word-free texts, repeated rows
    long = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(25)]
    texts = [t.replace(" ", "  " if i % 2 else " ", 3) for i in range(4) for t in long]
    texts += [t.replace("w1", "v1", 1) for t in long] + [None, "", "  ", "one", "ONE"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 0)],
                                 "doc_id long, text string, print long").repartition(5)
    rows = groups.simhash_groups(docs).collect()
    want = brute_force([groups.fingerprint_of(t) for t in texts])
    assert len(rows) == len(texts) + 1 and all(r.component_id == want[r.doc_id] for r in rows)
    kept = groups.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert groups.simhash_groups(docs.limit(0)).count() == 0


def test_a_crowded_key_is_dealt_in_blocks(spark):
    base = rng.getrandbits(62)
    prints = sorted({base ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for _ in range(150)})
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    root = {r.node: r.root for r in components(groups.near_prints(frame, block=16)).collect()}
    want = brute_force(prints)
    assert [root.get(p, p) for p in prints] == [prints[w] for w in want]


@pytest.mark.parametrize("backwards", [False, True])
def test_different_texts_with_one_id_are_judged_apart(spark, backwards):
    copied, unique = ("made up words about " + topic for topic in ("rivers and stones", "an old brass clock"))
    rows = [(3, copied), (5, copied), (5, unique), (5, unique), (None, "x")]
    docs = spark.createDataFrame(rows[::-1] if backwards else rows, "doc_id long, text string")
    kept = groups.keep_one_of_each_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, copied), (5, unique), (None, "x")], key=str)
