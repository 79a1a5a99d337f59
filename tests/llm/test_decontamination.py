import random

import numpy as np

from amity.llm import decontamination as dec

rng = random.Random(8)


def plain_alignment(item, passage):
    table, best = np.zeros((len(item) + 1, len(passage) + 1), dtype=int), 0
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (dec.MATCH if a == b else dec.MISMATCH),
                              table[i - 1, j] + dec.GAP, table[i, j - 1] + dec.GAP)
            best = max(best, int(table[i, j]))
    return best


def test_alignment_equals_the_full_table():
    for _ in range(60):
        item, passage = (np.array([rng.randrange(4) for _ in range(rng.randrange(1, 25))]) for _ in range(2))
        assert dec.align(item, passage)[0] == plain_alignment(item, passage)


def test_copies_and_edited_copies_are_found(spark):
    # made-up benchmark and documents
    words = [f"word{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(12)] + ["two words", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    filler = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, f"{filler(300)} {items[i].upper()}, {filler(50)}", "x") for i in range(6)]
    edited = [w if k % 9 else "changed" for k, w in enumerate(items[6].split())]
    docs += [(6, f"{filler(80)} {' '.join(edited)}", "x"), (7, filler(3000), "x"), (8, None, "x"), (9, "", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    for block in (dec.BLOCK_BYTES, 600):  # also with the benchmark in several blocks
        found = sorted((r.doc_id, r.item_id) for r in dec.contaminated_documents(frame, benchmark, block).collect())
        assert found == [(i, i) for i in range(7)]
    clean = dec.without_contaminated(frame, benchmark)
    assert clean.columns == frame.columns and sorted(r.doc_id for r in clean.collect()) == [7, 8, 9]
    assert dec.without_contaminated(frame, benchmark.limit(0)).count() == len(docs)


def test_heavily_edited_copies_are_found(spark):
    # made-up benchmark and documents: every fifth word is changed, so most trigrams are broken
    words = [f"word{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(10)]
    edited = [" ".join(w if k % 5 else "changed" for k, w in enumerate(item.split())) for item in items]
    texts = edited + items[:5]  # some items also have an exact copy
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in dec.contaminated_documents(docs, benchmark).collect())
    assert found == [(i, i % 10) for i in range(15)]


def test_copies_with_a_quarter_of_the_words_changed_keep_a_seed(spark):
    # made-up benchmark and documents of few words, so that some trigrams are common
    words = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(words, k=40)) for _ in range(8)]
    texts = [" ".join(w if (k + shift) % 4 else f"x{k}" for k, w in enumerate(item.split()))
             for item in items for shift in range(4)]
    texts += [" ".join(rng.choices(words, k=200)) for _ in range(50)] + items[:3] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dec.contaminated_documents(docs, benchmark).collect()}
    assert {(i, i // 4) for i in range(32)} <= found
    assert {(82 + i, i % 3) for i in range(60)} <= found


def test_candidates_equal_aligning_everything(spark):
    # made-up benchmark and documents; copies with one word in ten changed, between other words
    words = [f"word{i}" for i in range(60)]
    items = [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(15)]
    texts = [" ".join(rng.choices(words, k=30) + [w if rng.random() > 0.1 else "changed" for w in item.split()]
                      + rng.choices(words, k=30)) for item in items]
    texts += texts[:2] + [" ".join(rng.choices(words, k=80)) for _ in range(10)] + [None, ""]
    number = {w: i for i, w in enumerate([*words, "changed"])}
    coded = lambda text: np.array([number[w] for w in (text or "").split()], dtype=int)
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            if dec.align(coded(item), coded(text))[0] >= dec.MIN_SCORE * dec.MATCH * len(item.split())}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in dec.contaminated_documents(docs, benchmark).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert dec.contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert dec.contaminated_documents(docs, benchmark.limit(0)).count() == 0
